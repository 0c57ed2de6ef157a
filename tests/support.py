"""Helpers for building inputs and comparing results."""

import math
import tracemalloc
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.sources.tables import SCHEMAS, table_path


def to_arrow_table(rows, schema):
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def create_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_rows(path, table_name, rows):
    """Write tuples as a Parquet file with the schema of an input table."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, SCHEMAS[table_name]), path)


def read_rows(data_dir, table_name):
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, rel=1e-9, tolerance=1e-12):
    """Assert that rows match in any order, comparing floats within a tolerance.

    The non-float columns must uniquely identify each row.
    """

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=rel, abs_tol=tolerance)
        return left == right

    actual = sorted(as_tuples(actual), key=sort_key)
    expected = sorted(as_tuples(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert (
        result.schema.simpleString() == schema.simpleString()
    ), f"{result.schema} != {schema}"
    assert_same_rows(result, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_memory(action):
    """Run an action and return its result and the peak memory allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return action(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_input_rows(spark, action):
    """Run an action and return its result and the number of input records read."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(stage.inputRecords() for stage in stages)


def measure_shuffle_rows(spark, action):
    """Run an action and return its result and the number of shuffle records written."""
    result, stages = _run_and_collect_stages(spark, action)
    return result, sum(stage.shuffleWriteRecords() for stage in stages)


def _run_and_collect_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting rows")
    try:
        result = action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return result, [store.lastStageAttempt(stage_id) for stage_id in stage_ids]
