"""Atomic writes: output is staged under a hidden path and renamed on success, so the final path is never partial.

Requires a single writer per output and, like Structured Streaming checkpoints, a file system with atomic rename.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citeflow import filesystem
from citeflow.session import temporary_setting

logger = logging.getLogger(__name__)

REJECT_COLUMN = "reject"


@contextmanager
def publishing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path to write to, and move it to ``target`` if the block succeeds."""
    if filesystem.exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    parent = filesystem.qualify_path(spark, target).rpartition("/")[0]
    with filesystem.staging_folder(spark, parent) as staging_dir:
        staging_path = f"{staging_dir}/draft"
        yield staging_path
        filesystem.move(spark, staging_path, target)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    _publish_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_if_absent(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as Parquet unless ``path`` already exists. ``path`` must uniquely identify the source data."""
    if not filesystem.exists(rows.sparkSession, path):
        _publish_parquet(rows, path)


def set_aside(rows: DataFrame, path: str, label: str) -> None:
    """Quarantine rejected rows in a new table, rebalanced to avoid small files, and log the row count."""
    observation = Observation()
    _publish_parquet(
        rows.hint("rebalance").observe(observation, F.count("*").alias("rows")), path
    )
    if count := observation.get["rows"]:
        logger.warning("%s set aside: %d", label, count)


def quarantine_if_absent(rows: DataFrame, path: str, label: str) -> None:
    """Call ``set_aside`` unless ``path`` already exists. ``path`` must uniquely identify the source data."""
    if not filesystem.exists(rows.sparkSession, path):
        set_aside(rows, path, label)


def write_with_rejects(
    rows: DataFrame, path: str, rejects_path: str, label: str
) -> None:
    """Write the valid rows and quarantine the rejected ones in a single pass, without caching.

    A row is rejected if its ``reject`` struct is not null, and only that struct is quarantined. The table is published
    last, so a retry finds either a completed write or no table.
    """
    spark = rows.sparkSession
    if filesystem.exists(spark, path):
        return
    with publishing(spark, path) as staging_path:
        valid_path, invalid_path = (
            f"{staging_path}-parts/usable={flag}" for flag in ("true", "false")
        )
        # Keeping a writer open for each output partition lets tasks skip sorting their rows.
        with temporary_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
            rows.withColumn("usable", col(REJECT_COLUMN).isNull()).write.partitionBy(
                "usable"
            ).parquet(f"{staging_path}-parts")
        rejected_df = spark.read.schema(rows.schema).parquet(
            *[invalid_path] * filesystem.exists(spark, invalid_path)
        )
        quarantine_if_absent(
            rejected_df.select(f"{REJECT_COLUMN}.*"), rejects_path, label
        )
        # Readers take the table schema from _common_metadata, which hides the all-null reject column.
        rows.drop(REJECT_COLUMN).limit(0).write.parquet(f"{staging_path}-schema")
        filesystem.write_text(spark, f"{valid_path}/_SUCCESS", "")
        filesystem.move(
            spark,
            filesystem.list_directory(spark, f"{staging_path}-schema")[0].path,
            f"{valid_path}/_common_metadata",
        )
        filesystem.move(spark, valid_path, staging_path)


def _publish_parquet(rows: DataFrame, path: str) -> None:
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
