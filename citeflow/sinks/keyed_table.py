"""Upserts for narrow rows on plain Parquet. Use ``RangedTable`` for wide rows that should not be shuffled."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeflow import filesystem
from citeflow.filesystem import FileEntry
from citeflow.sinks.publish import write_if_absent

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    A merge writes only the incoming rows, so its cost is independent of the table size. Reads apply ``combine`` only
    to the changed keys and pass the rest of the snapshot through.

    ``combine`` reduces rows with the table's schema to one row per key. Like a maximum, it must be commutative,
    associative and idempotent. Merging the same batch twice then has no effect, so an interrupted job can safely be
    rerun.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    merges_per_snapshot: int = 30

    def exists(self) -> bool:
        """Return whether any batch has been merged into the table."""
        return bool(self._live_folders())

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` into the table. It must have at most one row per key."""
        live_folders = self._live_folders()
        self._append(df, _CHANGES if live_folders else _SNAPSHOT)
        if len(live_folders) >= self.merges_per_snapshot:
            self.compact()

    def read(self, only: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
        """Return the current row for each key. ``only`` filters the keys of both the snapshot and the changes."""
        paths = [folder.path for folder in self._live_folders()]
        reader = self.spark.read.schema(self.schema)
        snapshot_df = only(reader.parquet(*paths[:1]))
        if len(paths) <= 1:
            return snapshot_df
        changes_df = only(reader.parquet(*paths[1:]))
        keys = list(self.keys)
        matched_df = snapshot_df.join(changes_df, keys, "left_semi")
        unchanged_df = snapshot_df.join(changes_df, keys, "left_anti")
        return unchanged_df.unionByName(
            self.combine(matched_df.unionByName(changes_df))
        ).select(*snapshot_df.columns)

    def compact(self) -> None:
        """Compact the snapshot and its changes into a new snapshot."""
        self._append(self.read(), _SNAPSHOT)

    def superseded_folders(self) -> list[str]:
        """List the folders older than the latest snapshot. They are retained because readers may still use them."""
        live_folders = self._live_folders()
        return [
            folder.path
            for folder in filesystem.list_directory(self.spark, self.path)
            if folder not in live_folders
        ]

    def _live_folders(self) -> list[FileEntry]:
        folders = filesystem.list_directory(self.spark, self.path)
        snapshot_indices = [
            index
            for index, folder in enumerate(folders)
            if folder.name.endswith(_SNAPSHOT)
        ]
        return folders[snapshot_indices[-1] :] if snapshot_indices else []

    def _append(self, df: DataFrame, kind: str) -> None:
        latest_version = max(
            (int(folder.name.partition("-")[0]) for folder in self._live_folders()),
            default=0,
        )
        write_if_absent(df, f"{self.path}/{latest_version + 1:010}-{kind}")
