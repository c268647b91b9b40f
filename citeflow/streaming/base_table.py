"""Incrementally load the normalised base table as XML files arrive."""

from pyspark.sql import DataFrame, SparkSession

from citeflow.config import DEFAULT_START_YEAR, RunConfig
from citeflow.operators.normalize import AUTHOR_ROW_PATHS, AUTHOR_ROW_SCHEMA
from citeflow.plans.loading import base_table_rows
from citeflow.scratch import scratch_path
from citeflow.sinks.publish import write_with_rejects
from citeflow.sources import xml
from citeflow.sources.tables import table_path
from citeflow.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_file_stream,
    read_batches,
    scan_xml,
    repartition_if_needed,
)


def stream_base_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: str = DEFAULT_START_YEAR,
) -> DataFrame:
    """Stream the warehouse's baseline files and append their author rows to the base table."""
    output_dir = output_dir or scratch_path(spark, "base-table-stream")
    return follow_baseline(
        spark, RunConfig(table_path(data_dir, "baseline_files"), output_dir, start_year)
    )


def follow_baseline(
    spark: SparkSession, config: RunConfig, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append the author rows of each new XML file, from the start year onwards, and return the full table."""
    schema = xml.load_citation_schema(spark, AUTHOR_ROW_PATHS, config.schema_file)
    table_dir = f"{config.output_dir}/author_rows"
    rejects_dir = f"{config.output_dir}/rejects"

    def append_batch(chunks: DataFrame, batch_id: int) -> None:
        parsed = xml.parse_citations(
            repartition_if_needed(xml.split_records(chunks), chunks, config.xml_path),
            schema,
        )
        rows = base_table_rows(
            xml.with_reject_column(parsed), config.start_year, keep=["file_no"]
        )
        write_with_rejects(
            rows,
            f"{table_dir}/batch={batch_id}",
            f"{rejects_dir}/batch={batch_id}",
            "unreadable records",
        )

    run_file_stream(
        spark, config.xml_path, scan_xml, append_batch, config.output_dir, pace
    )
    return read_batches(spark, table_dir, f"file_no bigint, {AUTHOR_ROW_SCHEMA}")
