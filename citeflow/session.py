"""SparkSession setup and configuration tuned for the citeflow jobs."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed partition is worth the extra shuffle it may cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics that let scans skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "4m"


def build_session(
    app_name: str = "citeflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the default settings; if omitted, ``master`` is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_size_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a size setting in bytes, accepting values with a unit suffix such as ``128m``."""
    number, unit = re.fullmatch(
        r"(\d+)([kmgt]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless a batch size is already configured.

    Each core runs a Python worker that uses many times the batch size in memory. The setting is not restored,
    because plans read it at execution time.
    """
    spark.conf.set(
        _ARROW_BATCH_SETTING, spark.conf.get(_ARROW_BATCH_SETTING, _ARROW_BATCH_SIZE)
    )


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Override a session setting and restore its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Use one file listing task per core instead of one per path for readers created in this context."""
    parallelism = spark.sparkContext.defaultParallelism
    return temporary_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def relaxed_co_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow joins executed in this context to use inputs co-partitioned on a subset of the join keys."""
    return temporary_setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    )
