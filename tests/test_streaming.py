"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and failures."""

import random
import re
import shutil
from datetime import datetime
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from tallyfit.functions.linear import linear_design
from tallyfit.operators import transactions
from tallyfit.operators.examples import filter_labelled_points
from tallyfit.plans import streams
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.tables import read_table, stream_files, table_path
from tallyfit.streaming import baskets, models, words
from tests import awkward
from tests.support import assert_same_rows, get_physical_plan, write_rows

STREAMS = {
    streams.stream_initial_counts: "text_lines",
    streams.stream_word_counts: "text_lines",
    streams.stream_frequent_words: "text_lines",
    streams.stream_transaction_ingest: "basket_lines",
    streams.stream_top_pair: "basket_lines",
    streams.stream_selection_rates: "tosses",
    streams.stream_model_error: "line_examples",
    streams.stream_least_squares: "ring_examples",
    streams.stream_perceptron: "line_examples",
}


def write_micro_batches(folder, query, n_parts):
    """Write the edge-case rows to a data folder one part file at a time, yielding after each."""
    tables = awkward.make_tables()
    table_name = STREAMS[query]
    write_rows(
        table_path(folder, "stored_models"), "stored_models", tables["stored_models"]
    )
    rows = random.Random(1).sample(tables[table_name], len(tables[table_name]))
    if query is streams.stream_perceptron:
        rows.sort(key=lambda row: row[0])
    for index, batch in enumerate(batched(rows, len(rows) // n_parts + 1)):
        write_rows(
            f"{table_path(folder, table_name)}/part-{index}.parquet", table_name, batch
        )
        yield


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_restarts_and_batch_replay_are_idempotent(spark, awkward_dir, tmp_path, query):
    input_dir = str(tmp_path / "data")
    output_dir = tmp_path / "output"
    for index, _ in enumerate(write_micro_batches(input_dir, query, n_parts=3)):
        result = query(spark, input_dir, str(output_dir))
        if index == 1:
            # Simulate a crash between writing a batch and committing it, so Spark replays the batch.
            commit_files = [
                *output_dir.rglob("commits/1"),
                *output_dir.rglob("commits/.1.crc"),
            ]
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    assert_same_rows(result, query(spark, awkward_dir), tolerance=1e-9)


@pytest.mark.parametrize("failing_call", [1, 2])
def test_recovers_from_failure_between_table_upserts(
    spark, awkward_dir, tmp_path, monkeypatch, failing_call
):
    query = streams.stream_selection_rates
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    batches = write_micro_batches(input_dir, query, n_parts=2)
    next(batches)
    query(spark, input_dir, output_dir)
    next(batches)

    original_upsert, calls = KeyedTable.upsert, []

    def flaky_upsert(table, *args):
        calls.append(table)
        if len(calls) == failing_call:
            raise OSError("storage is away")
        original_upsert(table, *args)

    monkeypatch.setattr(KeyedTable, "upsert", flaky_upsert)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        query(spark, input_dir, output_dir)
    assert_same_rows(query(spark, input_dir, output_dir), query(spark, awkward_dir))


def test_new_and_stored_pair_counts_are_merged_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    original_upsert, shuffles = KeyedTable.upsert, []

    def spy_upsert(table, df, version):
        shuffles.extend(
            re.findall(r"Exchange hashpartitioning\(.*item_b", get_physical_plan(df))
        )
        original_upsert(table, df, version)

    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    for _ in write_micro_batches(str(tmp_path), streams.stream_top_pair, n_parts=2):
        shuffles.clear()
        streams.stream_top_pair(spark, str(tmp_path), str(tmp_path / "output"))
        assert len(shuffles) == 1


def test_pair_counts_handle_malformed_duplicate_and_late_lines(spark, tmp_path):
    monday = datetime(2025, 3, 3)
    tuesday = datetime(2025, 3, 4)
    # These lines, including the malformed ones, are synthetic test data.
    first_batch = [(1, monday, "t\ta b"), (2, monday, "t\tb a"), (3, monday, "t\tx y")]
    first_batch += [(3, monday, "t\tx y"), (4, None, "t\tx y"), (5, tuesday, "t\tp  p")]
    no_pairs_batch = [
        (6, monday, None),
        (7, monday, "x y"),
        (8, monday, "t\t"),
        (9, monday, ""),
    ]
    late_batch = [
        (1, monday, "t\ta b"),
        (10, monday, "t\ty x"),
        (11, tuesday, "t\tq r"),
    ]
    expected_top_pairs = [("a", "b", 2), ("a", "b", 2), ("x", "y", 2)]
    folder = table_path(str(tmp_path), "basket_lines")
    for index, (batch, top_pair) in enumerate(
        zip([first_batch, no_pairs_batch, late_batch], expected_top_pairs)
    ):
        rows = [(line_id, None, timestamp, line) for line_id, timestamp, line in batch]
        write_rows(f"{folder}/part-{index}.parquet", "basket_lines", rows)
        result = streams.stream_top_pair(spark, str(tmp_path), str(tmp_path / "output"))
        assert_same_rows(
            result, [(monday.date(), *top_pair), (tuesday.date(), "", "p", 2)]
        )


def test_single_stream_writes_transactions_and_quarantine(spark, awkward_dir, tmp_path):
    stream = stream_files(
        spark, "basket_lines", table_path(awkward_dir, "basket_lines")
    )
    job = baskets.ingest_transactions(stream, str(tmp_path))
    job.catch_up()
    assert len(job.writers) == 1
    lines = read_table(spark, awkward_dir, "basket_lines").distinct()
    expected_tables = {
        "transactions": transactions.parse_transactions(lines),
        "quarantine": transactions.rejected_lines(lines),
    }
    output_df = spark.read.parquet(str(tmp_path / "lines"))
    for table_name, expected in expected_tables.items():
        assert_same_rows(
            output_df.where(output_df["table"] == table_name).select(expected.columns),
            expected,
        )


def test_interrupted_backlog_resumes_from_next_unprocessed_range(
    spark, awkward_dir, tmp_path, monkeypatch
):
    stream = stream_files(
        spark, "line_examples", table_path(awkward_dir, "line_examples")
    )
    job = models.online_perceptrons(
        filter_labelled_points(stream), linear_design(), str(tmp_path), 150
    )
    original_upsert, versions = KeyedTable.upsert, []

    def flaky_upsert(table, df, version):
        versions.append(version)
        if versions == [0, 1]:
            raise OSError("storage is away")
        original_upsert(table, df, version)

    monkeypatch.setattr(KeyedTable, "upsert", flaky_upsert)
    with pytest.raises(StreamingQueryException, match="storage is away"):
        job.catch_up()
    result = job.catch_up()
    assert versions == [0, 1, 1, 2]
    assert_same_rows(
        result, streams.stream_perceptron(spark, awkward_dir), rel=0, tolerance=0
    )


def test_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    query = streams.stream_word_counts
    output_dir = tmp_path / "output"
    for _ in write_micro_batches(str(tmp_path), query, n_parts=2):
        query(spark, str(tmp_path), str(output_dir))
    shutil.copytree(output_dir / "table", tmp_path / "without-checkpoint" / "table")
    with pytest.raises(
        StreamingQueryException, match="does not belong to its checkpoint"
    ):
        query(spark, str(tmp_path), str(tmp_path / "without-checkpoint"))


def test_finds_frequent_words_with_limited_counters(spark, tmp_path):
    rare_words = [
        "".join(random.Random(n).choices("abcdefgh", k=9)) for n in range(900)
    ]
    for index, batch in enumerate(batched(rare_words, 300)):
        line = " ".join(
            [*batch, *["steady"] * 100, *["late"] * (300 if index == 2 else 0)]
        )
        write_rows(
            tmp_path / "in" / f"{index}.parquet",
            "text_lines",
            [(index, "f", None, line)],
        )
    lines = stream_files(spark, "text_lines", str(tmp_path / "in"), bytes_per_batch=1)
    job = words.frequent_words(
        lines, str(tmp_path / "out"), min_share=0.0, n_counters=10
    )
    rows = job.catch_up().collect()
    assert len(rows) <= 10
    assert {row.n_words for row in rows} == {1_500}
    estimates = {row.word: row.n_estimate for row in rows}
    assert all(150 <= estimates[word] <= 300 for word in ("steady", "late"))


def test_running_stream_processes_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = stream_files(spark, "text_lines", str(tmp_path / "in"))
    job = words.word_totals(lines, str(tmp_path / "out"))
    original_conf = spark.conf.getAll
    (query,) = job.start("100 milliseconds")
    try:
        assert job.read().collect() == []
        for file_number in (1, 2):
            write_rows(
                tmp_path / "draft", "text_lines", [(file_number, "f", None, "Again")]
            )
            (tmp_path / "draft").rename(tmp_path / "in" / f"{file_number}.parquet")
            query.processAllAvailable()
            assert_same_rows(job.read(), [("again", file_number, None, None)])
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
