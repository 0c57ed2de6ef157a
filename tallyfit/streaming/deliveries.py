"""Deduplication for exactly-once processing of streams with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate rows by ``id_col``, regardless of how late the duplicates arrive.

    Streaming deduplication shuffles every duplicate to the task that holds the state for its ID.
    Deduplicating map-side first keeps a producer stuck in a retry loop from overloading one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, indices = np.unique(
                batch[id_col].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_col]
    )
