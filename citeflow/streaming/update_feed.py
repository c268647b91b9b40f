"""Streaming jobs for the update feed: the latest state of each citation, search alerts and daily counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from citeflow.functions import fields
from citeflow.functions.arrays import count_elements
from citeflow.functions.dates import to_utc_date
from citeflow.operators import subjects
from citeflow.operators.grouping import latest_per_key
from citeflow.operators.joins import lookup_join
from citeflow.scratch import materialize, scratch_path
from citeflow.sinks.keyed_table import KeyedTable
from citeflow.sinks.publish import quarantine_if_absent
from citeflow.sources import delivery, xml
from citeflow.sources.tables import table_path
from citeflow.sources.updates import (
    CITATION_KEY,
    cut_updates,
    get_latest_changes,
    parse_updates,
)
from citeflow.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_file_stream,
    scan_xml,
    repartition_if_needed,
)

_CHANGE_SCHEMA = "pmid bigint, version bigint, file_no bigint, is_deleted boolean, article_title string"
_ALERT_SCHEMA = "list_name string, pmid bigint, first_file_no bigint, term string"
_COUNTS = ("readable", "unreadable", "deletions")
_COUNT_SCHEMA = ", ".join(f"{name} bigint" for name in _COUNTS)


def stream_citation_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the warehouse's update files and maintain the latest change for each affected citation."""
    output_dir = output_dir or scratch_path(spark, "citation-changes")
    return follow_changes(spark, table_path(data_dir, "update_files"), output_dir)


def follow_changes(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest change per ``(pmid, version)`` from incoming update files and return the table.

    Deletions are kept as tombstones so that a late-arriving file cannot restore a deleted citation.
    """
    table = KeyedTable(
        spark,
        f"{output_dir}/changes",
        _CHANGE_SCHEMA,
        CITATION_KEY,
        _get_latest_changes,
    )

    def upsert_changes(chunks: DataFrame, batch_id: int) -> None:
        raw_records = repartition_if_needed(cut_updates(chunks), chunks, xml_path)
        updates = materialize(
            parse_updates(raw_records, ["PMID", "Article.ArticleTitle"])
        )
        table.merge(
            get_latest_changes(updates).select(
                *CITATION_KEY, "file_no", "is_deleted", fields.article_title()
            )
        )
        quarantine_if_absent(
            xml.filter_rejected_records(updates),
            f"{output_dir}/rejects/batch={batch_id}",
            "unusable updates",
        )

    run_file_stream(spark, xml_path, scan_xml, upsert_changes, output_dir, pace)
    return table.read()


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, CITATION_KEY, ["file_no", "is_deleted"])


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the warehouse's update files and record one alert per term list and matching citation."""
    output_dir = output_dir or scratch_path(spark, "search-alerts")
    return run_alerts_stream(
        spark,
        table_path(data_dir, "update_files"),
        table_path(data_dir, "search_terms"),
        output_dir,
    )


def run_alerts_stream(
    spark: SparkSession,
    xml_path: str,
    terms_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain one alert per term list and citation with a matching MeSH heading, recording the first file and term."""
    table = KeyedTable(
        spark,
        f"{output_dir}/alerts",
        _ALERT_SCHEMA,
        ["list_name", "pmid"],
        _get_first_alerts,
    )
    schema = xml.load_citation_schema(spark, ["PMID", xml.HEADING_NAME_PATH])
    terms = subjects.distinct_search_terms(spark.read.parquet(terms_path))

    def upsert_alerts(chunks: DataFrame, _batch_id: int) -> None:
        records = xml.filter_valid_records(
            xml.parse_citations(
                repartition_if_needed(xml.split_records(chunks), chunks, xml_path),
                schema,
            )
        )
        matches = subjects.match_headings(
            records.dropna(subset="pmid"), terms, "pmid", "file_no"
        )
        table.merge(
            _get_first_alerts(matches.withColumnRenamed("file_no", "first_file_no"))
        )

    run_file_stream(spark, xml_path, scan_xml, upsert_alerts, output_dir, pace)
    return table.read()


def _get_first_alerts(matches: DataFrame) -> DataFrame:
    first_matches = matches.groupBy("list_name", "pmid").agg(
        F.min(struct("first_file_no", "term")).alias("first")
    )
    return first_matches.select("list_name", "pmid", "first.*")


def stream_daily_update_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the warehouse's update files and count files, records, parse errors and deletions per day."""
    output_dir = output_dir or scratch_path(spark, "daily-update-counts")
    return run_daily_counts_stream(
        spark, table_path(data_dir, "update_files"), output_dir
    )


def run_daily_counts_stream(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain counts for incoming update files by UTC publication date, deduplicating redelivered files.

    Empty files are counted too, except standalone zero-byte files, which Spark's readers skip.
    """
    file_counts = KeyedTable(
        spark,
        f"{output_dir}/files",
        f"file string, day date, {_COUNT_SCHEMA}",
        ["file"],
        _deduplicate_file_copies,
    )
    daily_counts = KeyedTable(
        spark,
        f"{output_dir}/days",
        f"day date, files bigint, {_COUNT_SCHEMA}",
        ["day"],
        _get_latest_daily_counts,
    )

    def upsert_counts(chunks: DataFrame, _batch_id: int) -> None:
        raw_records = repartition_if_needed(
            cut_updates(chunks, keep_empty=True), chunks, xml_path
        )
        batch_counts = materialize(
            _deduplicate_file_copies(_count_per_copy(raw_records))
        )
        file_counts.merge(batch_counts.join(file_counts.read(), "file", "left_anti"))
        affected_days = lookup_join(
            file_counts.read(),
            batch_counts.select("day").distinct(),
            ["day"],
            "left_semi",
        ).groupBy("day")
        daily_counts.merge(
            affected_days.agg(
                count("*").alias("files"),
                *(F.sum(name).alias(name) for name in _COUNTS),
            )
        )

    run_file_stream(spark, xml_path, scan_xml, upsert_counts, output_dir, pace)
    return daily_counts.read()


def _count_per_copy(texts: DataFrame) -> DataFrame:
    updates = parse_updates(texts, ["PMID"])
    is_record = ~col("is_notice")
    is_well_formed = col("fault").isNull() | (col("fault") == "no_pmid")
    return updates.groupBy(
        delivery.file_identity().alias("file"),
        to_utc_date("published_at").alias("day"),
        "copy_id",
    ).agg(
        count_if(is_record & is_well_formed).alias("readable"),
        count_if(is_record & ~is_well_formed).alias("unreadable"),
        F.sum(count_elements("deleted")).alias("deletions"),
    )


def _deduplicate_file_copies(copies: DataFrame) -> DataFrame:
    return (
        copies.groupBy("file")
        .agg(F.min(struct("day", *_COUNTS)).alias("first"))
        .select("file", "first.*")
    )


def _get_latest_daily_counts(days: DataFrame) -> DataFrame:
    # A day's file count never decreases, so the row with the highest count is the latest.
    return latest_per_key(days, ["day"], ["files"])
