"""A versioned Parquet table with atomic upserts by key."""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, batched
from posixpath import join
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tallyfit.operators.skew import join_by_group
from tallyfit.sources.scratch import materialize
from tallyfit.sources.versions import VersionedFolder

_CHANGES_DIR = "sorted-changes"
_COMPACTED_PREFIX = "since-"

_PAGE_ROWS = 2_000
# Looking up more keys than this would touch most pages, so fall back to a full scan.
_MAX_LOOKUP_KEYS = 1_000
# Longer IN lists are pushed down as a min/max range, so Parquet reads every page in between.
_HASHES_PER_IN_LIST = 10


class _Layer(NamedTuple):
    """The latest row for each key changed in versions ``first`` through ``last``."""

    first: int
    last: int
    path: str


class KeyedTable:
    """A merge-on-read table that stores the result of a stream or an incremental load.

    Each version stores only the changed rows, so upsert cost scales with the size of the change.
    Files are sorted by a hash of the ``seek_by`` columns (all key columns by default), so lookups
    skip the Parquet pages of other keys. When the layer count would exceed ``max_layers``, the
    newest layers are compacted. An older layer is included only once they total half its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        seek_by: Sequence[str] | None = None,
        max_layers: int = 16,
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, _hash int"
        self._key = list(key)
        self._seek_by = list(seek_by or key)
        self._max_layers = max_layers
        self._versions = VersionedFolder(spark, path)

    def next_version(self) -> int:
        """Return the next version number. All lower versions count as already processed."""
        return self._versions.next_number()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``matching``.

        ``matching`` must contain at least the ``seek_by`` columns.
        """
        return self._merge(self._layers(), matching)

    def newest_changes(self) -> DataFrame:
        """Return the rows upserted by the latest version."""
        version, folder = self._versions.current()
        return self._merge([_Layer(version, version, join(folder, _CHANGES_DIR))])

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` as one new version. It must contain at most one row per key."""
        existing_layers = self._layers()
        version = self.next_version() if version is None else version
        needs_compaction = len(existing_layers) >= self._max_layers
        with self._versions.publish(version) as folder:
            delta_layer = _Layer(version, version, join(folder, _CHANGES_DIR))
            self._write(df, delta_layer.path)
            if needs_compaction:
                to_compact = self._due_for_merging([delta_layer, *existing_layers])
                self._write(
                    self._merge(to_compact),
                    join(folder, f"{_COMPACTED_PREFIX}{to_compact[-1].first}"),
                )
        if needs_compaction:
            # Retain the superseded layers until the next compaction, for in-flight readers.
            self._versions.discard_except(
                {version, *(layer.last for layer in existing_layers)}
            )

    def _typed(self, columns: Sequence[str]) -> list[Column]:
        return [col(name).cast(self._schema[name].dataType) for name in columns]

    def _write(self, df: DataFrame, path: str) -> None:
        typed_df = df.select(self._typed(self._schema.names))
        sorted_df = typed_df.withColumn(
            "_hash", F.hash(*self._seek_by)
        ).sortWithinPartitions("_hash")
        sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)

    def _layers(self) -> list[_Layer]:
        """Return the minimal set of layers that covers all versions, newest first."""
        layers = []
        for version, folder in self._versions.newest_first():
            if layers and version >= layers[-1].first:
                continue
            names = self._versions.files.names(folder)
            if _CHANGES_DIR not in names:
                raise ValueError(
                    f"{folder} is not laid out as a keyed table; name a new folder"
                )
            compacted = next(
                (name for name in names if name.startswith(_COMPACTED_PREFIX)), None
            )
            first_version = (
                int(compacted.removeprefix(_COMPACTED_PREFIX)) if compacted else version
            )
            layers.append(
                _Layer(first_version, version, join(folder, compacted or _CHANGES_DIR))
            )
        return layers

    def _due_for_merging(self, layers: list[_Layer]) -> list[_Layer]:
        sizes = [self._versions.files.total_bytes(layer.path) for layer in layers]
        cumulative_sizes = list(accumulate(sizes, initial=0))
        eligible_indices = [
            i for i, size in enumerate(sizes) if size <= 2 * cumulative_sizes[i]
        ]
        return layers[: max([1, *eligible_indices]) + 1]

    def _merge(
        self, layers: list[_Layer], matching: DataFrame | None = None
    ) -> DataFrame:
        if not layers:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(0).select(nulls).limit(0)
        reader = self._spark.read.schema(self._stored_schema)
        df = reduce(
            DataFrame.union,
            (
                reader.parquet(path).withColumn("_version", lit(last))
                for _, last, path in layers
            ),
        )
        if matching is not None:
            df = self._matching(df, matching)
        if len(layers) == 1:
            return df.select(self._schema.names)
        latest_row = max_by(struct(*self._schema.names), "_version").alias("_row")
        return df.groupBy(self._key).agg(latest_row).select("_row.*")

    def _matching(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        join_keys = [name for name in self._key if name in matching.columns]
        lookup_df = materialize(matching.select(self._typed(join_keys)).distinct())
        hashes = (
            lookup_df.select(F.hash(*self._seek_by))
            .distinct()
            .take(_MAX_LOOKUP_KEYS + 1)
        )
        if len(hashes) <= _MAX_LOOKUP_KEYS:
            df = df.where(_build_hash_predicate([str(value) for (value,) in hashes]))
        return join_by_group(df, lookup_df, join_keys, self._key[-1], "left_semi")


def _build_hash_predicate(hashes: list[str]) -> str:
    """Build a predicate with a full IN list to filter rows quickly and short ones to skip pages."""

    def build_in_clause(values: Sequence[str]) -> str:
        return f"_hash IN ({', '.join(values)})"

    pushdown_filter = " OR ".join(
        map(build_in_clause, batched(hashes, _HASHES_PER_IN_LIST))
    )
    return f"{build_in_clause(hashes)} AND ({pushdown_filter})" if hashes else "false"
