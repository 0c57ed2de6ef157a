"""Helpers for running NumPy kernels over a text column in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Working memory is a few dozen times the chunk size or the longest text, whichever is larger.
CHUNK_BYTES = 2 << 20
# Per-row overhead added to each text's size, so that chunks of empty texts are also bounded.
_ROW_BYTES = 512

Kernel = Callable[[list[bytes]], pa.Array]


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the batch size is already configured.

    With Spark's 64 MB default, every task holds several times that much outside the JVM heap.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(3 * CHUNK_BYTES)))


def map_texts(
    text: Column | str, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply a kernel, built once per task, to lists of whole UTF-8 texts. Treat null as empty."""
    kernel = None

    def apply_kernel(texts: pa.Array) -> pa.Array:
        nonlocal kernel
        kernel = kernel or make_kernel()
        sizes = pc.binary_length(texts).to_numpy() + _ROW_BYTES
        results = [
            kernel(texts[chunk].to_pylist()) for chunk in chunks(sizes, CHUNK_BYTES)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_kernel, result_type)(coalesce(text, lit("")).cast("binary"))


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; an oversized item gets its own."""
    offsets, start = offsets_of(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def offsets_of(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + size - 1``."""
    offsets = offsets_of(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty segments sum to zero."""
    return np.diff(offsets_of(values)[offsets])


def to_list_array(values: np.ndarray, sizes) -> pa.ListArray:
    """Split values into Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(offsets_of(sizes).astype(np.int32), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list array and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)
