"""Load clinical trial registry pages, upsert one row per trial, and check crawl completeness.

``pages_path`` is the crawler's Parquet table of requests, or a directory or glob with one JSON file per page.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lit,
    max_by,
    percentile,
    struct,
    when,
    year,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import distinct_normalized
from citeflow.functions.text import fold, normalize_or_unknown
from citeflow.operators.joins import join_by_key, union_all
from citeflow.operators.versions import filter_current_records
from citeflow.scratch import materialize, scratch_path
from citeflow.sinks.keyed_table import KeyedTable
from citeflow.sinks.publish import publishing, quarantine_if_absent, write_with_rejects
from citeflow.sources import trial_pages
from citeflow.sources.delivery import fingerprint
from citeflow.sources.tables import read_table, table_path
from citeflow.sources.trial_pages import ENTRY_ORDER, PAGE_SIZE

_TRIAL_STATE_COLUMNS = (
    "brief_title",
    "overall_status",
    "start_date",
    "completion_date",
)


def load_trial_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse's registry pages into a table with one row per page and trial."""
    output_dir = output_dir or scratch_path(spark, "trial-entries")
    return store_trial_entries(spark, table_path(data_dir, "trial_pages"), output_dir)


def store_trial_entries(
    spark: SparkSession, pages_path: str, output_dir: str
) -> DataFrame:
    """Write entries from valid pages to ``trial_entries`` and bad pages to ``rejects`` in a new directory."""
    parsed_pages = trial_pages.parse_pages(
        trial_pages.scan_pages(spark.read, pages_path)
    )
    entries = trial_pages.explode_entries_with_rejects(parsed_pages).drop("fetched_at")
    with publishing(spark, output_dir) as staging_dir:
        write_with_rejects(
            entries,
            table_path(staging_dir, "trial_entries"),
            table_path(staging_dir, "rejects"),
            "bad pages",
        )
    return read_table(spark, output_dir, "trial_entries")


def upsert_trials(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest state of each trial from the warehouse's registry pages into the trial table."""
    return merge_trial_pages(
        spark,
        table_path(data_dir, "trial_pages"),
        output_dir or scratch_path(spark, "trials"),
    )


def merge_trial_pages(
    spark: SparkSession, pages_path: str, output_dir: str
) -> DataFrame:
    """Merge pages into the trial table in ``output_dir`` and return it.

    Each row tracks its source entry, so merges are idempotent and order-independent. Bad pages and entries
    without an ID are quarantined in ``rejects``.
    """
    parsed_pages = materialize(
        trial_pages.parse_pages(trial_pages.scan_pages(spark.read, pages_path))
    )
    entries = trial_pages.explode_entries(parsed_pages)
    bad_pages = trial_pages.filter_bad_pages(parsed_pages).withColumn(
        "fault", lit("bad_page")
    )
    entries_without_id = entries.filter(col("nct_id").isNull()).withColumn(
        "fault", lit("no_nct_id")
    )
    rejects_path = f"{output_dir}/rejects/delivery={fingerprint(spark, pages_path)}"
    quarantine_if_absent(
        union_all([bad_pages, entries_without_id]),
        rejects_path,
        "bad pages and entries without an id",
    )
    states = entries.dropna(subset="nct_id").select(
        "nct_id", *ENTRY_ORDER, *_TRIAL_STATE_COLUMNS
    )
    parsed_dates = {
        name: dates.parse_iso_date(name) for name in ("start_date", "completion_date")
    }
    latest_states = _latest_states(
        states.withColumns({**parsed_dates, "first_seen": col("fetched_at")})
    )
    table = KeyedTable(
        spark, f"{output_dir}/trials", latest_states.schema, ["nct_id"], _latest_states
    )
    table.merge(latest_states)
    return table.read().select(
        "nct_id",
        *_TRIAL_STATE_COLUMNS,
        "first_seen",
        col("fetched_at").alias("last_seen"),
    )


def _latest_states(states: DataFrame) -> DataFrame:
    latest_state = max_by(
        struct(*ENTRY_ORDER, *_TRIAL_STATE_COLUMNS), struct(*ENTRY_ORDER)
    )
    trials = states.groupBy("nct_id").agg(
        latest_state.alias("latest"), F.min("first_seen").alias("first_seen")
    )
    return trials.select("nct_id", "latest.*", "first_seen")


def trial_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed and missing pages per crawl, and whether it reached the empty page that ends pagination."""
    pages = materialize(
        trial_pages.parse_pages(read_table(spark, data_dir, "trial_pages")).select(
            "crawl_id", "page_from", trial_pages.extract_trial_ids().alias("ids")
        )
    )
    request_stats = pages.groupBy("crawl_id").agg(
        count("*").alias("requests"),
        count_if(col("ids").isNull()).alias("failed"),
        F.max("page_from").alias("last_offset"),
        (count_if(array_size("ids") == 0) > 0).alias("reached_end"),
    )
    trial_ids = pages.select("crawl_id", explode("ids").alias("nct_id"))
    trial_counts = trial_ids.groupBy("crawl_id").agg(
        count_distinct("nct_id").alias("trials")
    )
    crawl_stats = join_by_key(
        join_by_key(request_stats, _offset_coverage(pages), ["crawl_id"]),
        trial_counts,
        ["crawl_id"],
    ).fillna(0)
    expected_pages = when(
        col("last_offset") >= 0, expr(f"last_offset div {PAGE_SIZE}") + 1
    ).otherwise(0)
    return crawl_stats.select(
        "crawl_id",
        "requests",
        "failed",
        (expected_pages - col("fetched_offsets")).alias("missing_pages"),
        when(col("first_gap") <= col("last_offset"), col("first_gap")).alias(
            "first_missing"
        ),
        "reached_end",
        "trials",
    )


def _offset_coverage(pages: DataFrame) -> DataFrame:
    # The first gap is at offset 0 or right after a valid page, so there is no need to generate every expected offset.
    offset = col("page_from")
    valid_pages = pages.filter(
        col("ids").isNotNull() & (offset >= 0) & (offset % PAGE_SIZE == 0)
    )
    return (
        valid_pages.withColumn(
            "candidate", explode(array(lit(0), offset, offset + PAGE_SIZE))
        )
        .groupBy("crawl_id", "candidate")
        .agg(bool_or(col("candidate") == offset).alias("is_fetched"))
        .groupBy("crawl_id")
        .agg(
            count_if("is_fetched").alias("fetched_offsets"),
            F.min(when(~col("is_fetched"), col("candidate"))).alias("first_gap"),
        )
    )


def trial_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations that list each trial's ID as an accession number; 0 indicates an unreported trial."""
    citations = read_table(spark, data_dir, "citations")
    mentions = citations.select(
        "record_id",
        dates.publication_year().alias("year"),
        explode(distinct_normalized(fields.accession_numbers())).alias("accession"),
    )
    citation_counts = (
        filter_current_records(mentions, citations)
        .groupBy("accession")
        .agg(count("*").alias("citations"), F.min("year").alias("first_year"))
    )
    trials = trial_pages.get_latest_entries(
        read_table(spark, data_dir, "trial_pages"), "overall_status"
    )
    trials_with_counts = join_by_key(
        trials.withColumn("accession", fold("nct_id")), citation_counts, ["accession"]
    )
    return trials_with_counts.drop("accession").fillna({"citations": 0})


def trial_activity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trial counts and median duration in days by start year and status."""
    pages = read_table(spark, data_dir, "trial_pages")
    start_date = dates.parse_iso_date("start_date")
    duration_days = datediff(dates.parse_iso_date("completion_date"), start_date)
    trials = trial_pages.get_latest_entries(
        pages, "start_date", "completion_date", "overall_status"
    ).select(
        year(start_date).alias("start_year"),
        normalize_or_unknown("overall_status").alias("status"),
        when(duration_days >= 0, duration_days).alias("days"),
    )
    # Compute the exact median from a histogram, whose size is bounded by the date range rather than the trial count.
    duration_counts = (
        trials.dropna(subset="start_year")
        .groupBy("start_year", "status", "days")
        .count()
    )
    return duration_counts.groupBy("start_year", "status").agg(
        F.sum("count").alias("trials"),
        F.sum(when(col("days").isNotNull(), col("count")).otherwise(0)).alias(
            "timed_trials"
        ),
        percentile("days", 0.5, col("count")).alias("median_days"),
    )
