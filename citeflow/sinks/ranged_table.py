"""A large, range-partitioned table of wide rows on plain Parquet that supports upserts and deletes by key.

Rows are stored in one folder per range of the first key. A merge compares only the key and ordering columns to find
the newer rows, and writes just those as pending changes. Reads scan the ranges once and drop superseded rows with a
broadcast anti join on the pending keys, so the table is never shuffled. Before those keys become too large to
broadcast, compaction rewrites only the affected ranges. Files are never overwritten or deleted, so concurrent reads
are safe.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, percentile_approx, struct
from pyspark.sql.types import StructType

from citeflow import filesystem
from citeflow.operators.grouping import latest_per_key
from citeflow.operators.joins import is_broadcastable, lookup_join, union_all
from citeflow.scratch import materialize
from citeflow.session import bulk_file_listing
from citeflow.sinks.publish import publishing, store
from citeflow.sources.schemas import prune_schema

DELETED_COLUMN = "is_deleted"
MIN_RANGE_WIDTH = 100_000

_LAYOUT_FILE = "_ranged_table.json"
_RANGES, _CHANGES = "ranges", "changes"
_RANGE_COLUMN = "key_range"
_MAX_PENDING = 100
# The range width targets _ROWS_PER_RANGE rows per range, with the bulk of the keys in at most _MAX_RANGES ranges.
_MAX_RANGES = 20_000
_ROWS_PER_RANGE = 100_000
# For keys with more rows than this, stale rows are dropped before the shuffle to limit skew.
_HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class RangedTable:
    """A table with one row per ``keys`` value: the latest by ``order``, unless that row is flagged ``is_deleted``.

    Keys must not be null, and the first must be an integer. Deletes are retained as tombstones, so merges are
    idempotent and can be applied in any order.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    range_width: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "RangedTable | None":
        """Open the table at ``path``, or return None if there is none."""
        if not filesystem.exists(spark, f"{path}/{_LAYOUT_FILE}"):
            return None
        layout = json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
        return cls(spark, path, StructType.fromJson(layout.pop("schema")), **layout)

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        range_width: int | None = None,
    ) -> "RangedTable":
        """Create a table from an already materialized ``df``, shuffling it once. Duplicate keys are allowed."""
        spark = df.sparkSession
        layout = {
            "keys": list(keys),
            "order": list(order),
            "range_width": range_width or _range_width(df, keys[0]),
        }
        table = cls(spark, path, df.schema, **layout)
        sort_key = struct(*order)
        key_stats_df = df.groupBy(*keys).agg(
            F.count("*").alias("size"), F.max(sort_key).alias("_last")
        )
        hot_keys_df = materialize(
            key_stats_df.filter(col("size") > _HOT_KEY_ROWS).drop("size")
        )
        filtered_df = lookup_join(df, hot_keys_df, keys, "left").filter(
            col("_last").isNull() | (sort_key == col("_last"))
        )
        with publishing(spark, path) as staging_path:
            table._write_ranges(
                filtered_df.drop("_last"), f"{staging_path}/{1:010}-{_RANGES}"
            )
            filesystem.write_text(
                spark,
                f"{staging_path}/{_LAYOUT_FILE}",
                json.dumps(layout | {"schema": df.schema.jsonValue()}),
            )
        return table

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the nested ``paths`` plus the key and ordering columns."""
        read_schema = (
            self.schema
            if paths is None
            else prune_schema(
                self.schema, [*paths, *self.keys, *self.order, DELETED_COLUMN]
            )
        )
        return (
            self._with_deletions(read_schema)
            .filter(~col(DELETED_COLUMN))
            .drop(DELETED_COLUMN)
        )

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key. Missing columns are filled with null."""
        source_df = materialize(
            union_all([self._scan([], self.schema), df]).to(
                self._scan([], self.schema).schema
            )
        )
        target_df = self._with_deletions(
            prune_schema(self.schema, [*self.keys, *self.order]),
            self._ranges_of(source_df),
        )
        target_keys_df = target_df.select(*self.keys, struct(*self.order).alias("held"))
        source_keys_df = source_df.select(
            *self.keys, struct(*self.order).alias("offered")
        )
        stale_keys_df = materialize(
            lookup_join(target_keys_df, source_keys_df, self.keys)
            .filter(col("held") >= col("offered"))
            .select(*self.keys)
        )
        store(
            lookup_join(source_df, stale_keys_df, self.keys, "left_anti"),
            self._next_folder(_CHANGES),
        )
        _, pending_paths = self._folders()
        if len(pending_paths) > _MAX_PENDING or not is_broadcastable(
            self._scan(pending_paths, self.schema).select(*self.keys)
        ):
            self.compact()

    def compact(self) -> None:
        """Apply the pending changes by rewriting the affected ranges."""
        range_paths, pending_paths = self._folders()
        affected_ranges = self._ranges_of(self._scan(pending_paths, self.schema))
        df = self._scan(
            [
                *(
                    range_paths[range_id]
                    for range_id in affected_ranges & range_paths.keys()
                ),
                *pending_paths,
            ],
            self.schema,
        )
        with publishing(self.spark, self._next_folder(_RANGES)) as staging_path:
            self._write_ranges(df, staging_path)

    def _with_deletions(
        self, schema: StructType, range_ids: set[int] | None = None
    ) -> DataFrame:
        range_paths, pending_paths = self._folders()
        base_df = self._scan(
            [
                path
                for range_id, path in range_paths.items()
                if range_ids is None or range_id in range_ids
            ],
            schema,
        )
        if not pending_paths:
            return base_df
        changes_df = self._scan(pending_paths, schema)
        unchanged_df = lookup_join(
            base_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            latest_per_key(changes_df, self.keys, self.order)
        ).select(*schema.names)

    def _folders(self) -> tuple[dict[int, str], list[str]]:
        """Return the latest folder for each range, and the change folders that have not been compacted yet."""
        range_paths, pending_paths = {}, []
        for version_dir in filesystem.list_directory(self.spark, self.path):
            if version_dir.name.endswith(_CHANGES):
                pending_paths.append(version_dir.path)
            else:
                partitions = filesystem.list_directory(self.spark, version_dir.path)
                range_paths = range_paths | {
                    int(entry.name.partition("=")[2]): entry.path
                    for entry in partitions
                }
                pending_paths = []
        return range_paths, pending_paths

    def _next_folder(self, kind: str) -> str:
        latest_version = filesystem.list_directory(self.spark, self.path)[
            -1
        ].name.partition("-")[0]
        return f"{self.path}/{int(latest_version) + 1:010}-{kind}"

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        with bulk_file_listing(self.spark):
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )

    def _range_number(self) -> Column:
        return call_function("div", col(self.keys[0]), lit(self.range_width)).alias(
            _RANGE_COLUMN
        )

    def _ranges_of(self, df: DataFrame) -> set[int]:
        return {
            range_id
            for (range_id,) in df.select(self._range_number()).distinct().collect()
        }

    def _write_ranges(self, df: DataFrame, folder: str) -> None:
        partitioned_df = df.select("*", self._range_number()).repartition(_RANGE_COLUMN)
        latest_per_key(
            partitioned_df, [_RANGE_COLUMN, *self.keys], self.order
        ).write.partitionBy(_RANGE_COLUMN).parquet(folder)


def _range_width(df: DataFrame, key: str) -> int:
    bounds, count = df.agg(percentile_approx(key, [0.001, 0.999]), F.count("*")).first()
    num_ranges = min(
        _MAX_RANGES,
        max(count // _ROWS_PER_RANGE, df.sparkSession.sparkContext.defaultParallelism),
    )
    return max(MIN_RANGE_WIDTH, (bounds[1] - bounds[0]) // num_ranges if count else 0)
