"""Write a single large text file in parallel across the cluster rather than from one task."""

import itertools
import shutil
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from citeflow import filesystem
from citeflow.filesystem import FileEntry
from citeflow.sinks.publish import publishing

_LOCAL_FS_SCHEME = "file:"


def write_single_file(
    lines_df: DataFrame, path: str, header: str = "", footer: str = ""
) -> None:
    """Write ``header``, the single text column of ``lines_df`` (in no particular order) and ``footer`` to a new file.

    Tasks write part files in parallel. File systems that support concat, such as HDFS, concatenate their blocks; on a
    shared mount, tasks copy each part to its offset in the output. Object stores support neither and are rejected
    before any work starts.
    """
    spark = lines_df.sparkSession
    can_concat = filesystem.supports_concat(spark, path)
    if not can_concat and not filesystem.qualify_path(spark, path).startswith(
        _LOCAL_FS_SCHEME
    ):
        raise ValueError(
            f"the file system of {path} cannot join parts into one file; use HDFS or a shared mount"
        )
    with publishing(spark, path) as staging_path:
        parts_dir = f"{staging_path}-parts"
        lines_df.write.text(parts_dir)
        filesystem.write_text(spark, f"{parts_dir}/head", header)
        filesystem.write_text(spark, f"{parts_dir}/tail", footer)
        # Sorting by name puts "head" before Spark's "part-..." files and "tail" after them.
        parts = filesystem.list_directory(spark, parts_dir)
        if can_concat:
            filesystem.write_text(spark, f"{parts_dir}/whole", "")
            filesystem.concat_files(
                spark, f"{parts_dir}/whole", [part.path for part in parts if part.size]
            )
            filesystem.move(spark, f"{parts_dir}/whole", staging_path)
        else:
            _copy_to_offsets(spark, parts, staging_path.removeprefix(_LOCAL_FS_SCHEME))


def _copy_to_offsets(spark: SparkSession, parts: list[FileEntry], target: str) -> None:
    def copy_part(row: Row) -> None:
        # Idempotent: a retried task writes the same bytes at the same offset.
        with open(row.source, "rb") as source_file, open(target, "r+b") as target_file:
            target_file.seek(row.offset)
            shutil.copyfileobj(source_file, target_file)

    Path(target).touch(exist_ok=False)
    offsets = itertools.accumulate((part.size for part in parts), initial=0)
    part_offsets = [
        (part.path.removeprefix(_LOCAL_FS_SCHEME), offset)
        for part, offset in zip(parts, offsets)
    ]
    spark.createDataFrame(part_offsets, "source string, offset bigint").foreach(
        copy_part
    )
