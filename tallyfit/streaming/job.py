"""Start streaming queries and apply each micro-batch to a table exactly once."""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyfit.operators.skew import sample_range_boundaries, range_index
from tallyfit.session import is_local, temporary_settings
from tallyfit.sources.files import Files
from tallyfit.sources.keyed_table import KeyedTable
from tallyfit.sources.scratch import materialize, scratch_scope

# State without a watermark outgrows the heap, so default to the disk-backed RocksDB state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on start, so config overrides must not run concurrently.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """Configured stream writers and a ``read`` callable that returns their stored output."""

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger of the given interval."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the queries, and return the stored result."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _start(self, **trigger: str | bool) -> list[StreamingQuery]:
        defaults = dict(_STATE_SETTINGS)
        sc = self.spark.sparkContext
        if is_local(self.spark):
            # Each shuffle partition has its own state store; local mode needs only one per core.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        settings = {
            name: self.spark.conf.get(name, value) for name, value in defaults.items()
        }
        with _START_LOCK, temporary_settings(self.spark, settings):
            return [writer.trigger(**trigger).start() for writer in self.writers]


def result_table(
    stream: DataFrame, folder: str, schema: str, key: Sequence[str]
) -> KeyedTable:
    """Return the output table of the streaming job in ``folder``."""
    return KeyedTable(stream.sparkSession, join(folder, "table"), schema, key)


def upsert_stream(
    stream: DataFrame,
    folder: str,
    table: KeyedTable,
    transform: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
) -> StreamJob:
    """Apply ``transform`` to each micro-batch and upsert it with the batch ID as table version.

    For a streaming aggregation, a micro-batch contains the updated groups. After a restart Spark
    may replay the last batch; if its version already exists, the upsert is skipped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        next_version = table.next_version()
        if batch_id == next_version:
            with scratch_scope():
                table.upsert(transform(batch_df, batch_id), batch_id)
        elif batch_id == next_version - 1:
            # Spark commits a batch's state only when all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise _checkpoint_mismatch_error(folder)

    return _build_job(stream, folder, table, process_batch)


def upsert_stream_in_order(
    stream: DataFrame,
    folder: str,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame],
    id_col: str,
    rows_per_commit: int,
) -> StreamJob:
    """Transform and upsert each micro-batch of a stateless stream in ascending ``id_col`` ranges.

    A batch's range boundaries are saved to a manifest before any upsert, and each range is
    committed as its own table version. If Spark replays the batch, committed ranges are skipped.
    """
    files = Files(stream.sparkSession, folder)

    def manifest_path(batch_id: int) -> str:
        return join(folder, "ranges", f"{batch_id:06d}.json")

    def read_manifest(batch_id: int) -> tuple[range, list[int]]:
        manifest = json.loads(files.read_text(manifest_path(batch_id)))
        return (
            range(manifest["version"], manifest["version"] + len(manifest["cuts"]) + 1),
            manifest["cuts"],
        )

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(manifest_path(batch_id)):
            bounds = sample_range_boundaries(
                batch_df, id_col, batch_df.count() // rows_per_commit + 1
            )
            first_version = read_manifest(batch_id - 1)[0].stop if batch_id else 0
            files.write_text(
                manifest_path(batch_id),
                json.dumps({"version": first_version, "cuts": bounds}),
            )
        versions, bounds = read_manifest(batch_id)
        if not versions.start <= table.next_version() <= versions.stop:
            raise _checkpoint_mismatch_error(folder)
        versioned_df = batch_df.withColumn(
            "_version", versions.start + range_index(col(id_col), bounds)
        )
        if bounds:
            versioned_df = materialize(
                versioned_df.hint("rebalance", "_version"), "_version"
            )
        for version in range(table.next_version(), versions.stop):
            with scratch_scope():
                range_df = versioned_df.where(col("_version") == version).drop(
                    "_version"
                )
                table.upsert(transform(range_df), version)

    return _build_job(stream, folder, table, process_batch)


def _build_job(
    stream: DataFrame,
    folder: str,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamJob:
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", join(folder, "checkpoint"))
        .foreachBatch(process_batch)
    )
    return StreamJob(stream.sparkSession, [writer], table.read)


def _checkpoint_mismatch_error(folder: str) -> RuntimeError:
    return RuntimeError(f"the table in {folder} does not belong to its checkpoint")
