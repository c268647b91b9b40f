"""Deduplicate citations to their current record: the highest version, with ties going to the most recently loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from citeflow.functions.text import ColumnOrName, as_column
from citeflow.operators.grouping import latest_per_key

RECENCY_COLUMNS = ("version", "record_id")


def current_records(citations: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Return one row per ``pmid`` with the given columns from its current record.

    The columns are projected first, so the full nested record is never shuffled. The result is partitioned by
    ``pmid``, so grouping by keys that include ``pmid`` needs no further shuffle.
    """
    projected = citations.select(
        "pmid",
        *RECENCY_COLUMNS,
        *(as_column(column).alias(name) for name, column in columns.items())
    )
    return latest_per_key(projected, ["pmid"], RECENCY_COLUMNS).select("pmid", *columns)


def filter_current_records(matches: DataFrame, citations: DataFrame) -> DataFrame:
    """Keep the rows of ``matches`` whose ``record_id`` identifies a current record.

    For searches this is cheaper than ``current_records`` because only the ids of non-matching records are shuffled.
    Grouping the result by keys that include ``record_id`` reuses the join's partitioning.
    """
    current_ids = citations.groupBy("pmid").agg(current_record_id().alias("record_id"))
    return matches.join(current_ids.select("record_id"), "record_id")


def current_record_id() -> Column:
    """Return an aggregate expression for the current ``record_id`` within a ``pmid`` group."""
    return max_by("record_id", struct(*RECENCY_COLUMNS))
