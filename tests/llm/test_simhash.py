"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from tallyfit.llm import queries, simhash
from tallyfit.llm.components import EDGE_SCHEMA, connected_components
from tallyfit.session import temporary_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    generate_long_text,
    generate_text,
    shingles,
)
from tests.support import create_df, get_physical_plan


def reference_simhash(text):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 4)
    ]
    bit_counts = [
        np.count_nonzero(np.array(hashes, np.uint64) >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return {node: min(component) for node, component in component_by_node.items()}


def find_near_duplicate_pairs(fingerprints, max_distance=4):
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def test_query_matches_all_pairs_reference(spark, sample_dir, sample_documents):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"]) for doc in sample_documents
    }
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert (
        len(set(component_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    actual = queries.near_duplicate_components(spark, sample_dir).collect()
    assert sorted(actual) == sorted(expected)


def test_edge_case_rows_get_expected_groups(spark, as_if_large):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, generate_long_text(), *["la la la la"] * 100])
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id in [*texts, 3]
    ]
    expected += [
        (None, to_signed_int64(fingerprints[3]), 3),
        (None, to_signed_int64(reference_simhash("alone")), None),
    ]
    rows = [*texts.items(), (3, texts[3]), (None, texts[3]), (None, "alone")]
    actual = simhash.near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("n_fingerprints", [0, 10**11])
@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4, 7, 8])
def test_fingerprints_within_max_distance_share_a_signature(
    max_distance, n_fingerprints
):
    rng = random.Random(0)
    masks = simhash.variant_masks(max_distance, n_fingerprints)
    for _ in range(5000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), max_distance))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("n_fingerprints", [10**6, 10**9, 10**10, 10**11, 10**12])
def test_random_signature_collisions_are_bounded_at_any_scale(n_fingerprints):
    masks = simhash.variant_masks(4, n_fingerprints)
    min_signature_bits = min((mask % 2**64).bit_count() for mask in masks)
    assert (
        n_fingerprints >> min_signature_bits <= simhash.MAX_RANDOM_COLLISIONS
        and len(masks) < 300
    )


def test_longer_signatures_produce_same_groups(spark, monkeypatch):
    rng = random.Random(4)
    masks = simhash.variant_masks(4, 10**11)
    monkeypatch.setattr(simhash, "variant_masks", lambda *_: masks)
    values = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
        )
        for centre in [rng.getrandbits(64) for _ in range(100)]
        for n_flips in (0, 3, 4, 5)
    }
    fingerprints = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    parents = dict(
        connected_components(simhash.find_spanning_edges(fingerprints)).collect()
    )
    identity_map = {value: value for value in values}
    assert identity_map | parents == reference_connected_components(
        values, find_near_duplicate_pairs(identity_map)
    )


def test_tiling_skewed_buckets_preserves_components_without_emitting_all_pairs(spark):
    rng, values = random.Random(1), set()
    for n_members, n_flips in [(500, 2), (300, 3), (60, 4), *[(3, 2)] * 30]:
        centre = rng.getrandbits(64)
        for _ in range(n_members):
            values.add(
                to_signed_int64(
                    centre ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))
                )
            )
    reference_edges = find_near_duplicate_pairs({value: value for value in values})
    fingerprints = create_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = create_df(
        spark,
        simhash.find_spanning_edges(fingerprints, tile_size=64).collect(),
        EDGE_SCHEMA,
    )
    assert edges.count() < len(reference_edges) / 10
    actual = {value: value for value in values} | dict(
        connected_components(edges).collect()
    )
    assert actual == reference_connected_components(values, reference_edges)


def test_connected_components_merges_long_paths_across_small_batches(spark):
    shuffled_nodes = random.Random(2).sample(range(1000, 2000), 200)
    edges = [
        (max(pair), min(pair))
        for pair in [*pairwise(shuffled_nodes), *pairwise(range(200))]
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        actual = connected_components(create_df(spark, edges, EDGE_SCHEMA)).collect()
    component_ids = reference_connected_components(
        [*shuffled_nodes, *range(200)], edges
    )
    assert sorted(actual) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    words = generate_words(3, 4000)
    original = " ".join(words)
    edited = " ".join(["changed", *words[1:]])
    expected_rows = [
        (2, edited),
        (7, None),
        (9, generate_text(1)),
        (9, generate_text(2)),
        (None, generate_text(3)),
    ]
    duplicate_rows = [
        (5, original),
        (6, original.upper()),
        (None, original),
        (8, ""),
        *expected_rows,
    ]
    docs = create_documents_df(spark, duplicate_rows + expected_rows)
    result = simhash.drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert get_physical_plan(result).count("Exchange hashpartitioning") == 2
    assert Counter(result.collect()) == Counter(
        create_documents_df(spark, expected_rows).collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(create_documents_df(spark, [])).collect() == []
