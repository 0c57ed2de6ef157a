"""Test benchmark leak detection against a dynamic-programming edit distance reference."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyfit.llm import decontamination, queries
from tallyfit.llm.decontamination import best_match, drop_contaminated, find_leaks
from tallyfit.sources.tables import table_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_long_text,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

# Synthetic benchmark item.
QUESTION = "Which river of the Éden valley flows north past the old mill, and why?"


def create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "item_id bigint, text string")
    )


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_token != text_token)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    return words


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for length in [1, 2, 7, 63, 64, 65, 130] * 15:
        pattern, text = (
            rng.choices(range(3), k=size) for size in (length, rng.randint(0, 150))
        )
        assert best_match(pattern, text) == reference_best_match(pattern, text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_finds_exactly_the_items_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(1)
    # A tiny vocabulary makes accidental partial matches common.
    items = [rng.choices("abcd", k=rng.randint(8, 40)) for _ in range(10)]
    texts = [
        rng.choices("abcd", k=rng.randint(0, 20))
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, 7))
        + rng.choices("abcd", k=rng.randint(0, 20))
        for _ in range(150)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        matches = [
            (n, len(item), *reference_best_match(item, text))
            for n, item in enumerate(items)
        ]
        expected[doc_id] = [match for match in matches if match[2] <= match[1] // 5]
    assert 5 < sum(not leaks for leaks in expected.values()) < 100

    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert (
        dict(find_leaks(docs, benchmark, block_bytes=block_bytes).collect()) == expected
    )


def test_benchmark_leaks_flags_verbatim_matches_in_sample(
    spark, sample_dir, sample_documents
):
    items = pq.read_table(table_path(sample_dir, "benchmark"))["text"].to_pylist()
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    verbatim_ids = {
        doc["doc_id"]
        for doc in sample_documents
        if any(i in doc["text"] for i in items)
    }
    assert len(result) == len(sample_documents)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_edge_case_rows_are_dropped_only_if_contaminated(spark):
    cjk_text = "次の文章を読んで問いに答えなさい"
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, cjk_text),
        (2, None),
        (3, ""),
        (4, "one two"),
    ]
    reformatted_question = "“WHICH river—of the E\u0301DEN\u00a0valley ﬂows north\npast the old mill and why”"
    contaminated_rows = [
        (50, reformatted_question),
        (None, QUESTION),
        (51, f"{generate_long_text()} {QUESTION}"),
    ]
    contaminated_rows += [(52, f"はい、{cjk_text}。")]
    partial_matches = [(60, QUESTION[:36]), (61, QUESTION[36:])]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *partial_matches,
        (None, None),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = create_documents_df(spark, clean_rows + contaminated_rows)
    benchmark = create_benchmark_df(spark, items)

    result = drop_contaminated(docs, benchmark)
    assert Counter(result.collect()) == Counter(
        create_documents_df(spark, clean_rows).collect()
    )
    assert result.dtypes == docs.dtypes and "Exchange" not in get_physical_plan(result)
    leaks = dict(find_leaks(docs, benchmark).collect())
    assert leaks[50] == [(1, 14, 0, 14)] and leaks[52] == [(None, 16, 0, 18)]


def test_short_items_match_only_whole_documents(spark):
    items = [(1, "Who built the old mill?"), (2, "mill")]
    texts = [
        "who built the new mill",
        "Mill!",
        "nobody knows who built the old mill",
        "a mill",
        "",
    ]
    leaks = dict(
        find_leaks(
            create_documents_df(spark, enumerate(texts)),
            create_benchmark_df(spark, items),
        ).collect()
    )
    assert leaks == {0: [(1, 5, 1, 5)], 1: [(2, 1, 0, 1)], 2: [], 3: [], 4: []}


def test_multi_block_benchmark_materializes_only_matches(
    spark, as_if_large, monkeypatch
):
    items = [(n, " ".join(f"w{n}x{word}" for word in range(12))) for n in range(4)]
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (7, "twice"), (7, "twice")]
    docs = create_documents_df(
        spark, clean_rows + [(100 + n, items[n % 4][1]) for n in range(400)]
    )
    original_materialize = decontamination.materialize
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    result = drop_contaminated(docs, create_benchmark_df(spark, items), block_bytes=80)
    assert Counter(result.collect()) == Counter(
        create_documents_df(spark, clean_rows).collect()
    )
    assert 0 < sum(row_counts) <= len(items)


def test_empty_tables(spark):
    rows = [(1, QUESTION)]
    assert (
        find_leaks(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert find_leaks(
        create_documents_df(spark, rows), create_benchmark_df(spark, [])
    ).collect() == [(1, [])]
