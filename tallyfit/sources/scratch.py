"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import is_local
from tallyfit.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine falls back to a temporary folder, which lasts until
    the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyfit-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return join(shared_folder(spark), "tallyfit", f"{purpose}-{uuid.uuid4().hex}")


def new_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when its ``scratch_scope`` or the application exits."""
    path = new_folder(spark, "scratch")
    folder = Files(spark, path).create_folder(path)
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.callback(folder.remove)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch folders created in a block or decorated job when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a scratch folder and read it back to avoid recomputation.

    This truncates the lineage like a checkpoint and gives the optimizer accurate size statistics.
    Filters on the ``partition_by`` columns benefit from partition pruning.
    """
    return _write_and_read_back(
        rows, new_scratch_folder(rows.sparkSession), *partition_by
    )


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of one iteration and clean up its intermediate scratch tables."""
    folder = new_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(step(), folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(folder, mode="append", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
