"""Helpers for processing incoming files in micro-batches."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from citeflow import filesystem
from citeflow.operators.partitioning import core_count
from citeflow.scratch import scratch_scope
from citeflow.sources import delivery, xml


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings: process the available files and stop, or run indefinitely if ``poll_seconds`` is set."""

    files_per_batch: int = 10_000
    poll_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


def run_file_stream(
    spark: SparkSession,
    path: str,
    scan: Callable[[DataStreamReader, str], DataFrame],
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run ``process_batch`` on the files at ``path`` that are not yet recorded in the checkpoint in ``output_dir``."""

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            process_batch(batch, batch_id)

    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=trigger_config.files_per_batch, maxFileAge="36500d"
    )
    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = scan(reader, _to_stream_glob(spark, path)).writeStream.foreachBatch(
        process_batch_with_cleanup
    )
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .start()
    )
    try:
        # Poll in Python rather than blocking in the JVM so an interrupt can stop a long-running stream cleanly.
        while trigger_config.poll_seconds and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()


def _to_stream_glob(spark: SparkSession, path: str) -> str:
    # The file stream source requires a directory or glob, so convert a file path to a glob matching only that file.
    if not filesystem.is_file(spark, path):
        return path
    directory, separator, name = path.rpartition("/")
    return f"{directory}{separator}[{name[0]}]{name[1:]}"


def scan_xml(reader: DataStreamReader, path: str) -> DataFrame:
    """Read incoming citation files as a stream of text chunks."""
    return delivery.scan_delivery(reader, path, xml.RECORD_TAG)


def repartition_if_needed(
    raw_records: DataFrame, batch: DataFrame, path: str
) -> DataFrame:
    """Repartition a batch's raw records only if its input splits are too few or too skewed to use every core."""
    has_few_partitions = 2 * batch.rdd.getNumPartitions() <= core_count(batch)
    return (
        xml.repartition_records(raw_records)
        if has_few_partitions or delivery.has_skewed_splits(batch.sparkSession, path)
        else raw_records
    )


def read_batches(spark: SparkSession, directory: str, schema: str) -> DataFrame:
    """Read all batch output under ``directory``, or return an empty DataFrame if no batch has run."""
    paths = [directory] if filesystem.exists(spark, directory) else []
    return spark.read.schema(schema).parquet(
        *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
