"""Tests for versioned outputs, keyed tables, count files and scratch folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tallyfit.sources import scratch
from tallyfit.sources.count_files import merge_parts, read_counts, write_counts
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.versions import latest_output_folder, new_output
from tests.support import assert_same_rows, create_df, measure_input_rows

COUNTS_SCHEMA = "key string, n bigint"


def test_existing_output_folder_requires_replace_and_keeps_its_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError), new_output(spark, str(tmp_path)):
        pass
    with new_output(spark, str(tmp_path), replace=True) as folder:
        pass
    assert latest_output_folder(spark, str(tmp_path)) == folder
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_replace_keeps_previous_version_as_latest(spark, tmp_path):
    output = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        latest_output_folder(spark, output)
    with new_output(spark, output) as first_folder:
        pass
    with pytest.raises(RuntimeError), new_output(
        spark, output, replace=True
    ) as failed_folder:
        raise RuntimeError
    assert latest_output_folder(spark, output) == first_folder
    with new_output(spark, output, replace=True) as second_folder:
        pass
    assert latest_output_folder(spark, output) == second_folder != failed_folder


def test_keyed_table_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    def open_table():
        return KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], max_layers=2)

    assert open_table().read().collect() == []
    open_table().upsert(create_df(spark, [("old", 0)], COUNTS_SCHEMA))
    table, expected = open_table(), {"old": 0}
    for version in range(1, 8):
        changes = {None: version, f"k{version % 3}": version}
        table.upsert(create_df(spark, changes.items(), COUNTS_SCHEMA))
        expected |= changes
        assert_same_rows(open_table().read(), expected.items())

    lookup_keys = create_df(
        spark, [(None,), ("old",), ("old",), ("absent",)], "key string"
    )
    assert_same_rows(table.read(matching=lookup_keys), [(None, 7), ("old", 0)])
    # Superseded versions are deleted, except for the one written by an earlier run.
    assert sorted(int(path.name[1:]) for path in tmp_path.iterdir()) == [0, 4, 5, 6, 7]


def test_small_upsert_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], max_layers=2)
    table.upsert(spark.range(1_000_000).selectExpr("string(id) AS key", "id AS n"))

    def increment_count():
        for _ in range(3):
            existing_df = table.read(matching=create_df(spark, [("77",)], "key string"))
            table.upsert(existing_df.selectExpr("key", "n + 1 AS n"))

    assert 0 < measure_input_rows(spark, increment_count)[1] < 100_000
    assert_same_rows(
        table.read().where("key IN ('77', '78')"), [("77", 80), ("78", 78)]
    )


def test_lookup_reads_about_one_page_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, n bigint", ["key"])
    table.upsert(
        spark.range(3_000_000, numPartitions=1).selectExpr("id AS key", "-id AS n")
    )
    for n_keys in (0, 40, 1_000):
        lookup_keys = spark.range(n_keys).toDF("key")
        actual, n_read = measure_input_rows(
            spark, table.read(matching=lookup_keys).collect
        )
        assert sorted(actual) == [(key, -key) for key in range(n_keys)]
        assert n_read <= 2_100 * n_keys


def test_keyed_table_rejects_incompatible_folder_layout(spark, tmp_path):
    with new_output(spark, str(tmp_path), replace=True) as folder:
        Path(folder, "changes").mkdir()
    with pytest.raises(ValueError, match="not laid out"):
        KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"]).read()


def test_count_file_round_trips_keys_with_special_characters(spark, tmp_path):
    keys = [
        "",
        " ",
        '"',
        '"a"',
        "\\",
        "\\n",
        "[x]",
        "a\tb",
        "a\r\nb",
        "\x00\x7f",
        "é😀",
    ]
    keys += ["\N{LINE SEPARATOR}", "\N{BYTE ORDER MARK}"]
    counts = [(key, 10**14 + index) for index, key in enumerate(keys)]
    write_counts(
        create_df(spark, counts, COUNTS_SCHEMA), "key", str(tmp_path / "counts")
    )
    actual = read_counts(spark, str(tmp_path / "counts"), "key")
    assert_same_rows(actual.drop("result_line"), counts)


def test_part_files_are_merged_in_order(spark, tmp_path):
    counts_df = spark.range(1_000, 1_300).selectExpr("string(id) AS key", "id AS n")
    sorted_df = counts_df.repartitionByRange(12, "key").sortWithinPartitions("key")
    write_counts(sorted_df, "key", str(tmp_path / "parts"), quoted=False)
    merge_parts(spark, str(tmp_path / "parts"), str(tmp_path / "merged"))
    assert (tmp_path / "merged").read_text() == "".join(
        f"{n}\t{n}\n" for n in range(1_000, 1_300)
    )


def test_malformed_count_file_error_includes_file_name(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "part-0").write_text('"a"\t1\n"b\n')
    with pytest.raises(PySparkException, match="damaged count line in .*part-0"):
        read_counts(spark, str(tmp_path), "key").collect()


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        df = scratch.materialize(spark.range(3))
        file_path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert df.count() == 3
    assert not file_path.parent.exists()


def test_cluster_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
