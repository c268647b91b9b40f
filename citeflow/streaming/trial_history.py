"""Incrementally maintain each clinical trial's status history as registry pages arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from citeflow.functions.text import fold
from citeflow.operators.grouping import latest_per_key
from citeflow.operators.joins import lookup_join, union_all
from citeflow.operators.ordered import SegmentedWindow
from citeflow.scratch import materialize, materialize_with_metric, scratch_path
from citeflow.sinks.keyed_table import KeyedTable
from citeflow.sinks.publish import REJECT_COLUMN, write_with_rejects
from citeflow.sources import trial_pages
from citeflow.sources.tables import table_path
from citeflow.sources.trial_pages import ENTRY_ORDER
from citeflow.streaming.arrivals import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_file_stream,
    read_batches,
)

_OBSERVATION_SCHEMA = (
    "nct_id string, fetched_at timestamp, page_id bigint, entry_no int, status string"
)
_HISTORY_SCHEMA = "nct_id string, change_no int, status string, previous_status string, seen_at timestamp, batch bigint"
_HISTORY_KEY = ("nct_id", "change_no")


def stream_trial_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the warehouse's registry pages and maintain each trial's status history."""
    output_dir = output_dir or scratch_path(spark, "trial-history")
    return run_trial_status_stream(
        spark, table_path(data_dir, "trial_pages"), output_dir
    )


def run_trial_status_stream(
    spark: SparkSession,
    pages_path: str,
    output_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a history table with one row for each trial's initial status and each status change.

    Pages can arrive out of order, so all observations are stored and each batch replays the affected trials from their
    earliest new observation. Adding observations never reduces the number of changes, so the upsert overwrites all
    stale rows.
    """
    history = KeyedTable(
        spark,
        f"{output_dir}/history",
        _HISTORY_SCHEMA,
        _HISTORY_KEY,
        _get_latest_revisions,
    )

    def upsert_history(pages: DataFrame, batch_id: int) -> None:
        batch_dir = f"{output_dir}/sightings/batch={batch_id}"
        entries = trial_pages.explode_entries_with_rejects(
            trial_pages.parse_pages(pages)
        )
        statuses = entries.select(
            "nct_id",
            *ENTRY_ORDER,
            fold("overall_status").alias("status"),
            REJECT_COLUMN,
        )
        output_rows = statuses.filter(
            (col("nct_id").isNotNull() & col("status").isNotNull())
            | col(REJECT_COLUMN).isNotNull()
        )
        write_with_rejects(
            output_rows,
            batch_dir,
            f"{output_dir}/rejects/batch={batch_id}",
            "bad pages",
        )
        timeline = read_batches(spark, batch_dir, _OBSERVATION_SCHEMA).withColumn(
            "change_no", lit(None).cast("int")
        )
        if history.exists():
            all_observations = read_batches(
                spark, f"{output_dir}/sightings", _OBSERVATION_SCHEMA
            )
            timeline = _build_affected_timeline(timeline, all_observations, history)
        history.merge(
            _detect_status_changes(timeline).withColumn(
                "batch", lit(batch_id).cast("bigint")
            )
        )

    run_file_stream(
        spark, pages_path, trial_pages.scan_pages, upsert_history, output_dir, pace
    )
    return history.read().drop("batch")


def _build_affected_timeline(
    new_observations: DataFrame, all_observations: DataFrame, history: KeyedTable
) -> DataFrame:
    # A trial's history before its earliest new observation is unaffected, so the last such change seeds the replay.
    affected_trials, min_since_micros = materialize_with_metric(
        new_observations.groupBy("nct_id").agg(F.min("fetched_at").alias("since")),
        F.min(unix_micros("since")),
    )
    trial_history = materialize(
        history.read(only=lambda df: lookup_join(df, affected_trials, ["nct_id"]))
    )
    prior_changes = latest_per_key(
        trial_history.filter(col("seen_at") < col("since")), ["nct_id"], ["change_no"]
    )
    seed_rows = prior_changes.select(
        "nct_id", col("seen_at").alias("fetched_at"), "status", "change_no"
    )
    # A literal lower bound can be pushed down to the scan to skip old files.
    recent = all_observations.filter(
        col("fetched_at") >= timestamp_micros(lit(min_since_micros).cast("bigint"))
    )
    replay_rows = lookup_join(recent, affected_trials, ["nct_id"]).filter(
        col("fetched_at") >= col("since")
    )
    return union_all([replay_rows.drop("since"), seed_rows])


def _detect_status_changes(timeline: DataFrame) -> DataFrame:
    # Seed rows add their existing change_no to the running sum, so new changes are numbered from there.
    window = SegmentedWindow(["nct_id"], ENTRY_ORDER)
    lagged = window.with_previous(window.split(timeline), "previous_status", "status")
    changes = lagged.filter(~col("status").eqNullSafe(col("previous_status")))
    numbered = window.with_running_sum(changes, "number", coalesce("change_no", lit(1)))
    return numbered.filter(col("change_no").isNull()).select(
        "nct_id",
        col("number").cast("int").alias("change_no"),
        "status",
        "previous_status",
        col("fetched_at").alias("seen_at"),
    )


def _get_latest_revisions(history: DataFrame) -> DataFrame:
    return latest_per_key(history, _HISTORY_KEY, ["batch"])
