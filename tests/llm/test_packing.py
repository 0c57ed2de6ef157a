"""Tests for sequence packing against reference token IDs from the tokenizers library."""

import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyfit.llm import queries
from tallyfit.llm.hilbert import hilbert_index
from tallyfit.llm.packing import assemble_sequences, pack_documents
from tallyfit.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    generate_text,
    generate_random_texts,
)


def reference_token_ids(path, texts, end_id=1):
    texts = [text or "" for text in texts]
    encodings = Tokenizer.from_file(path).encode_batch_fast(
        texts, add_special_tokens=False
    )
    return [(*encoding.ids, end_id) for encoding in encodings]


def unpack_token_ids(rows):
    return np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()


def sort_and_validate_pieces(pieces, length):
    """Sort pieces, checking that they fill their sequences without gaps or overlaps."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, length)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length
    return pieces


def test_query_packs_every_token(spark, sample_dir, sample_documents, word_tokenizer):
    token_ids = reference_token_ids(
        word_tokenizer, [doc["text"] for doc in sample_documents]
    )
    tokens_by_doc = dict(zip([doc["doc_id"] for doc in sample_documents], token_ids))
    packed_counts = defaultdict(int)
    for piece in sort_and_validate_pieces(
        queries.packed_pieces(spark, sample_dir).collect(), 2048
    ):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        packed = struct.pack(
            f"<{piece.length}I", *tokens[piece.start :][: piece.length]
        )
        assert piece.ids_crc32 == zlib.crc32(packed)
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }


@pytest.mark.parametrize(
    ("kind", "end_id"), [("word_tokenizer", 1), ("byte_tokenizer", 70_000)]
)
def test_edge_case_rows_round_trip_through_packing(spark, request, kind, end_id):
    path = request.getfixturevalue(kind)
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *generate_random_texts(4000), generate_long_text()]
        )
    )
    rows += [*rows[:8], (None, "no id"), (None, "no id"), (3, "an id twice")]
    pieces = pack_documents(create_documents_df(spark, rows), path, end_id, 500)
    unpacked = []
    for piece in sort_and_validate_pieces(pieces.collect(), 500):
        if piece.start == 0:
            unpacked.append((piece.doc_id, []))
        unpacked[-1][1].extend(unpack_token_ids([piece]))
    doc_ids, texts = zip(*rows)
    expected = Counter(zip(doc_ids, reference_token_ids(path, texts, end_id)))
    assert (
        Counter((doc_id, tuple(token_ids)) for doc_id, token_ids in unpacked)
        == expected
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_similar_documents_are_adjacent_regardless_of_partitioning(
    spark, word_tokenizer
):
    docs = create_documents_df(
        spark,
        [(n, generate_text(n, 300, ("aa", "bb", "cc")[n % 3])) for n in range(300)],
    )
    pieces = sort_and_validate_pieces(
        pack_documents(docs, word_tokenizer, 1).collect(), 2048
    )
    languages = [piece.doc_id % 3 for piece in pieces if piece.start == 0]
    assert (
        np.mean([previous == current for previous, current in pairwise(languages)])
        > 0.9
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        repartitioned_pieces = pack_documents(
            docs.repartition(3), word_tokenizer, 1
        ).collect()
    assert sort_and_validate_pieces(repartitioned_pieces, 2048) == pieces


def test_duplicate_texts_do_not_cause_partition_skew(spark, word_tokenizer):
    docs = create_documents_df(
        spark, [(doc_id, "the same text") for doc_id in range(4000)]
    )
    partition_ids = (
        pack_documents(docs, word_tokenizer, 1)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert max(Counter(partition_ids).values()) < 1000


def test_range_partitions_scale_with_corpus_size_without_changing_output(
    spark, word_tokenizer
):
    docs = create_documents_df(spark, [(n, generate_text(n, 300)) for n in range(300)])
    expected = sort_and_validate_pieces(
        pack_documents(docs, word_tokenizer, 1).collect(), 2048
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        pieces = pack_documents(docs, word_tokenizer, 1)
    assert len(set(pieces.selectExpr("spark_partition_id()").collect())) > 20
    assert sort_and_validate_pieces(pieces.collect(), 2048) == expected


def test_only_last_sequence_is_padded(spark, word_tokenizer):
    pieces = pack_documents(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), word_tokenizer, 1, 64
    )
    token_ids = unpack_token_ids(sort_and_validate_pieces(pieces.collect(), 64))
    sequences = sorted(assemble_sequences(pieces, 70_001, 64).collect())
    assert len(token_ids) % 64 and unpack_token_ids(sequences) == token_ids + [
        70_001
    ] * (-len(token_ids) % 64)
    assert sum(row.n_tokens for row in sequences) == len(token_ids)


def test_empty_input_returns_no_sequences(spark, word_tokenizer):
    assert assemble_sequences(
        pack_documents(create_documents_df(spark, []), word_tokenizer, 1)
    ).isEmpty()
