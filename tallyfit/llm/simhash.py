"""Near-duplicate detection by SimHash (Charikar 2002) and deletion-variant signatures.

Two fingerprints within Hamming distance ``d``, split into ``d // 2 + 1`` segments, have a segment
that differs by at most one bit. With that bit as a wildcard the segments are equal, so an equi-join
on all one-wildcard variants of all segments finds every match, and a distance check rejects false
positives. Signatures get longer as the corpus grows, to keep random collisions bounded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from tallyfit.llm.batches import (
    flatten_list_array,
    map_texts,
    offsets_of,
    concat_ranges,
)
from tallyfit.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
    to_star_edges,
)
from tallyfit.llm.words import WordSpans
from tallyfit.operators.skew import join_by_group, long_array, task_count_for_bytes
from tallyfit.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Target number of fingerprints per tile, a row of fingerprints that share a signature.
TILE_SIZE = 512
# Beyond this many random collisions per signature, longer signatures are cheaper.
MAX_RANDOM_COLLISIONS = 4096

_BITS = 64
_HASH_SEED = 42
_SAMPLED_PER_TILE = 16
_ENTRY_BYTES = 32
_COMPARISON_BATCH_SIZE = 1 << 19
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit fingerprint of a full text, as a signed integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half of the space-joined shingles, including duplicates. A text with fewer
    than ``shingle_words`` words is a single shingle. A null, empty or blank text gives zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text, lambda: partial(_compute_fingerprints, width=shingle_words), "bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Compute the ``fingerprint`` and ``component_id`` of each ``doc_id, text`` row.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts without words are matched
    like any others. Duplicate rows are all returned. A document with a null id still connects its
    neighbours, but ``component_id`` is null only if the component has no other id.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return _with_component_min(
        materialize(fingerprints), "doc_id", max_distance
    ).select("doc_id", "fingerprint", col("smallest").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns.

    The row with the smallest ``doc_id`` is kept, with nulls last. Ties are broken by the hash of
    the text, and rows with the same id and text are deduplicated.
    """
    is_null_id = isnull("doc_id").alias("unnamed")
    text_hash = xxhash64("text").alias("hash")
    row_key = struct(is_null_id, "doc_id", text_hash).alias("identity")
    fingerprints = docs.select(
        row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_component_min(materialize(fingerprints), "identity", max_distance)
    duplicates = grouped.where(col("identity") != col("smallest")).select("identity")
    # With identical key types, the deduplication and the anti join share one shuffle of the texts.
    join_key = row_key.cast(duplicates.schema["identity"].dataType).alias("identity")
    unique_docs = docs.select(join_key, struct("*").alias("row")).dropDuplicates(
        ["identity"]
    )
    return unique_docs.join(duplicates.hint("merge"), "identity", "left_anti").select(
        "row.*"
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges that span each near-duplicate component of distinct ``fingerprint`` values.

    The index is self-joined on the signature without materializing pairs: fingerprints with the
    same signature are collected into a tile and verified there. A hot signature is salted into
    several tiles, which are joined with each other across many tasks. Each task emits a spanning
    forest of the matches that it verifies, never all pairs in a group.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    join_keys = ["variant", "signature"]
    n_fingerprints = fingerprints.count()
    masks = variant_masks(max_distance, n_fingerprints)
    n_tasks = task_count_for_bytes(
        fingerprints.sparkSession, n_fingerprints * len(masks) * _ENTRY_BYTES
    )

    # The sample only sets the number of tiles per signature; every fingerprint is compared.
    sample_rate = min(1.0, _SAMPLED_PER_TILE / tile_size)
    sampled = _signatures(fingerprints.sample(sample_rate, seed=0), masks)
    n_tiles = ceil(count("*") / (sample_rate * tile_size)).cast("int").alias("n_tiles")
    hot_keys = materialize(
        sampled.groupBy(*join_keys).agg(n_tiles).where("n_tiles > 1")
    )
    index = _signatures(fingerprints.repartition(n_tasks, "fingerprint"), masks)

    def build_tiles(entries: DataFrame, *tile_columns: str) -> DataFrame:
        members = collect_list("fingerprint").alias("left")
        return (
            entries.repartition(n_tasks, *join_keys, *tile_columns)
            .groupBy(*join_keys, *tile_columns)
            .agg(members)
        )

    unsalted_tiles = build_tiles(
        join_by_group(index, hot_keys, join_keys, "fingerprint", "left_anti")
    )
    unsalted_pairs = unsalted_tiles.where(array_size("left") > 1).select(
        "left", col("left").alias("right")
    )

    salt = pmod(xxhash64("fingerprint"), "n_tiles").cast("int")
    salted = join_by_group(index, hot_keys, join_keys, "fingerprint").withColumn(
        "tile", salt
    )
    salted_tiles = materialize(build_tiles(salted, "tile", "n_tiles"))
    left_tiles = salted_tiles.withColumn(
        "tile", explode(sequence("tile", col("n_tiles") - 1))
    )
    right_tiles = salted_tiles.select(
        *join_keys, "tile", col("left").alias("right")
    ).hint("merge")
    salted_pairs = left_tiles.join(right_tiles, [*join_keys, "tile"]).select(
        "left", "right"
    )
    return unsalted_pairs.union(salted_pairs).mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def variant_masks(max_distance: int, n_fingerprints: int = 0) -> list[int]:
    """Return signed bit masks that each select one segment except for one wildcard bit.

    An even distance leaves one segment that needs no wildcard, because it must be equal if all
    others differ by two bits. Its width is chosen to minimise random collisions. Masks that are
    too short for ``n_fingerprints`` are extended, which changes the cost but not the matches.
    """
    n_wildcard_segments = (max_distance + 1) // 2

    def build_masks(n_wildcard_bits: int) -> list[int]:
        boundaries = [
            n_wildcard_bits * index // max(n_wildcard_segments, 1)
            for index in range(n_wildcard_segments + 1)
        ]
        masks = [
            (1 << end) - (1 << start) - (1 << wildcard)
            for start, end in pairwise(boundaries)
            for wildcard in range(start, end)
        ]
        return (
            masks
            if max_distance % 2
            else [*masks, (1 << _BITS) - (1 << n_wildcard_bits)]
        )

    candidates = map(build_masks, range(n_wildcard_segments, _BITS + 1))
    best_masks = min(
        candidates,
        key=lambda candidate: sum(0.5 ** mask.bit_count() for mask in candidate),
    )
    extended_masks = [
        extended
        for mask in best_masks
        for extended in _extend_mask(mask, max_distance, n_fingerprints)
    ]
    return np.array(extended_masks, np.uint64).view(np.int64).tolist()


def _extend_mask(mask: int, max_distance: int, n_fingerprints: int) -> Iterator[int]:
    """Yield the mask, or its extensions by each of ``max_distance + 1`` slices of its unset bits.

    Matching fingerprints agree on at least one of those slices. Slices that would add more index
    entries than they save comparisons are not used.
    """
    unset_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    n_slices = max_distance + 1
    is_long_enough = n_fingerprints >> mask.bit_count() <= MAX_RANDOM_COLLISIONS
    if is_long_enough or 2 ** (len(unset_bits) // n_slices) <= 2 * n_slices:
        yield mask
        return
    for offset in range(n_slices):
        yield from _extend_mask(
            mask + sum(unset_bits[offset::n_slices]), max_distance, n_fingerprints
        )


def _signatures(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    variants = posexplode(long_array(masks)).alias("variant", "mask")
    signature = col("fingerprint").bitwiseAND(col("mask")).alias("signature")
    return fingerprints.select("fingerprint", variants).select(
        "fingerprint", "variant", signature
    )


def _with_component_min(
    fingerprints: DataFrame, name: str, max_distance: int
) -> DataFrame:
    """Add ``smallest``, the component's minimum of column ``name``, to materialized fingerprints."""
    # Deduplicate identical fingerprints before generating signatures.
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(name).alias("own"), count("*").alias("n_rows")
        )
    )
    roots = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    roots = roots.withColumnRenamed("node", "fingerprint").hint("merge")
    with_root = distinct.join(roots, "fingerprint", "left")
    with_root = materialize(
        with_root.withColumn("parent", coalesce("parent", "fingerprint"))
    )

    component_stats = with_root.groupBy("parent").agg(
        F.min("own").alias("smallest"), F.sum("n_rows").alias("n")
    )
    duplicate_groups = materialize(component_stats.where("n > 1").drop("n"))
    members = join_by_group(with_root, duplicate_groups, ["parent"], "fingerprint")
    members = materialize(members.select("fingerprint", "smallest"))
    joined = join_by_group(fingerprints, members, ["fingerprint"], name, "left")
    return joined.withColumn("smallest", coalesce("smallest", name))


def _compute_fingerprints(texts: list[bytes], width: int) -> pa.Array:
    words = WordSpans(texts)
    normalized, starts = words.single_spaced()
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    start_word = concat_ranges(words.offsets[:-1], n_shingles)
    end_word = np.minimum(start_word + width, words.offsets[text_indices + 1])
    spans = map(slice, memoryview(starts[start_word]), memoryview(starts[end_word] - 1))
    digests = map(
        xxhash.xxh64_intdigest, map(normalized.__getitem__, spans), repeat(_HASH_SEED)
    )
    hash_bytes = (
        np.fromiter(digests, "<u8", len(start_word)).view(np.uint8).reshape(-1, 8)
    )

    # Counting the values of each byte is eight times less work than counting each bit.
    histograms = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        for byte in hash_bytes.T
    ]
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    bits = np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
    return pa.array(bits.view("<i8").ravel())


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check candidates by Hamming distance, emitting at most one edge per fingerprint per batch."""
    for batch in batches:
        edges = []
        for left, right in _stack_tiles_by_shape(batch):
            distances = np.bitwise_count(
                (left[:, :, None] ^ right[:, None, :]).view(np.uint64)
            )
            row, i, j = np.nonzero(distances <= max_distance)
            nodes = np.hstack([left, right])
            row_offsets = row * nodes.shape[1]
            roots = local_connected_components(
                nodes.size, row_offsets + i, row_offsets + left.shape[1] + j
            )
            edges.append([nodes.ravel(), nodes.ravel()[roots]])
        src, dst = np.hstack(edges)
        yield to_star_edges(src[src != dst], dst[src != dst])


def _stack_tiles_by_shape(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stack tile pairs with the same shape to vectorize comparisons across small tiles."""
    (left, n_left), (right, n_right) = flatten_list_array(
        batch["left"]
    ), flatten_list_array(batch["right"])
    left_offsets = offsets_of(n_left)
    right_offsets = offsets_of(n_right)
    shape_keys = n_left << 32 | n_right
    order = np.argsort(shape_keys)
    for rows in np.split(order, np.flatnonzero(np.diff(shape_keys[order])) + 1):
        height, width = n_left[rows[0]], n_right[rows[0]]
        chunk_size = max(_COMPARISON_BATCH_SIZE // (height * width), 1)
        for start in range(0, len(rows), chunk_size):
            chunk = rows[start : start + chunk_size, None]
            yield left[left_offsets[chunk] + np.arange(height)], right[
                right_offsets[chunk] + np.arange(width)
            ]
