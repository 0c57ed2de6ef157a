"""Pack documents into training sequences so that similar documents share a sequence.

Documents are sorted by the Hilbert curve key of their projected token vectors and concatenated
into one token stream, which is split into sequences. Only the final sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    xxhash64,
)

from tallyfit.llm import hilbert
from tallyfit.llm.batches import (
    CHUNK_BYTES,
    chunks,
    map_texts,
    offsets_of,
    concat_ranges,
)
from tallyfit.llm.token_ids import Encoder, id_type
from tallyfit.llm.vocabulary import read_tokenizer
from tallyfit.operators.skew import (
    estimated_bytes,
    long_array,
    sample_range_boundaries,
    range_index,
    task_count_for_bytes,
)
from tallyfit.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
# Token ids are serialized as bytes; ``np.frombuffer(ids, ID_TYPE)`` reads them without a copy.
ID_TYPE = np.dtype("<u4")

_TIE_BITS = 63 - hilbert.DIMENSIONS * hilbert.BITS_PER_DIMENSION
_PIECE_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset", "curve_key"]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows, append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece of a document in a sequence: ``doc_id``, its ``start`` in the
    document, its ``length``, the document's ``doc_tokens``, the ``sequence_id`` (dense from 0),
    its ``offset`` there, the document's ``curve_key``, and the token ``ids`` as ``ID_TYPE``.

    A null or empty text yields only ``end_id``. Null ids and duplicate rows are packed like any
    others. Ties on the curve key are broken by a hash of the id, so the result does not depend on
    partitioning, and a large group of duplicate texts is spread over many tasks.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError(
            "sequence_length must be positive, and end_id must not be negative"
        )
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_file))
    dtype = id_type(tokenizer_json.value, end_id)

    tokens = map_texts(
        "text",
        lambda: partial(
            _tokenize, Encoder(tokenizer_json.value, dtype), dtype.type(end_id), seed
        ),
        "curve_key bigint, doc_tokens bigint, packed binary",
    )
    tie_break = pmod(xxhash64("doc_id"), lit(1 << _TIE_BITS))
    tokenized = materialize(
        docs.select("doc_id", tokens.alias("tokens"))
        .select("doc_id", "tokens.*")
        .withColumn("sort_key", shiftleft("curve_key", _TIE_BITS) + tie_break)
    )

    # Range boundaries and offsets need only two narrow columns, so token ids are shuffled once.
    boundaries = sample_range_boundaries(
        tokenized, "sort_key", task_count_for_bytes(spark, estimated_bytes(tokenized))
    )
    with_range = tokenized.withColumn("range", range_index(col("sort_key"), boundaries))
    tokens_per_range = dict(
        with_range.groupBy("range").agg(F.sum("doc_tokens")).collect()
    )
    range_starts = list(
        accumulate(
            (tokens_per_range.get(index, 0) for index in range(len(boundaries))),
            initial=0,
        )
    )
    sorted_docs = (
        with_range.withColumn("range_start", long_array(range_starts)[col("range")])
        .repartitionById(len(range_starts), "range")
        .sortWithinPartitions("sort_key", "doc_id", "packed")
        .select("doc_id", "curve_key", "range_start", "packed")
    )
    numeric_fields = ", ".join(f"{name} bigint" for name in _PIECE_COLUMNS)
    schema = (
        f"doc_id {dict(sorted_docs.dtypes)['doc_id']}, {numeric_fields}, ids binary"
    )
    return sorted_docs.mapInArrow(
        partial(_split_into_pieces, dtype=dtype, length=sequence_length), schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces of each sequence into one training row.

    Returns ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of its pieces in order,
    and ``ids`` padded to ``sequence_length``.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    sequence_tokens = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(sequence_tokens, sequence_length * ID_TYPE.itemsize, padding).alias("ids"),
    )


def _tokenize(
    encoder: Encoder, end_id: np.integer, seed: int, texts: list[bytes]
) -> pa.Array:
    encoded_docs = encoder.encode(texts)
    columns = {
        "curve_key": pa.array(hilbert.compute_hilbert_keys(encoded_docs, seed)),
        "doc_tokens": pa.array([len(ids) + 1 for ids in encoded_docs]),
        "packed": pa.array([ids.tobytes() + end_id.tobytes() for ids in encoded_docs]),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition (a sorted, contiguous range of documents) at sequence boundaries."""
    position = None
    for batch in batches:
        batch_doc_lengths = (
            pc.binary_length(batch["packed"]).to_numpy().astype(np.int64)
            // dtype.itemsize
        )
        for chunk in chunks(batch_doc_lengths, CHUNK_BYTES // dtype.itemsize):
            docs = batch[chunk]
            doc_lengths = batch_doc_lengths[chunk]
            position = docs["range_start"][0].as_py() if position is None else position
            doc_offsets = position + offsets_of(doc_lengths)
            position = doc_offsets[-1]

            first_sequence = doc_offsets[:-1] // length
            n_pieces = (doc_offsets[1:] - 1) // length - first_sequence + 1
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            sequence_ids = concat_ranges(first_sequence, n_pieces)
            piece_starts = np.maximum(doc_offsets[doc_indices], sequence_ids * length)
            ids = np.frombuffer(b"".join(docs["packed"].to_pylist()), dtype).astype(
                ID_TYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_offsets[doc_indices],
                    "length": np.diff(piece_starts, append=position),
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts - sequence_ids * length,
                    "curve_key": docs["curve_key"].take(doc_indices),
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids, piece_starts[1:] - piece_starts[0])
                    ],
                }
            )
