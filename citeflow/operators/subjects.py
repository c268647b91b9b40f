"""Subject search: match citation heading names against lists of terms.

Terms and names are normalized, then matched exactly. The lookup runs map-side, so only matches are shuffled and a
heading that appears in half of the corpus does not become a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode, size, when

from citeflow.functions import dates, fields
from citeflow.functions.arrays import distinct_normalized, evaluate_once
from citeflow.functions.text import ColumnOrName, fold
from citeflow.operators.joins import lookup_join
from citeflow.operators.versions import filter_current_records


def distinct_search_terms(search_terms: DataFrame) -> DataFrame:
    """Return the distinct normalized ``term`` values for each ``list_name``."""
    return (
        search_terms.select("list_name", fold("term").alias("term")).dropna().distinct()
    )


def get_terms_for_list(search_terms: DataFrame, list_name: str) -> DataFrame:
    """Return the distinct normalized ``term`` values for the given list."""
    return (
        distinct_search_terms(search_terms)
        .filter(col("list_name") == list_name)
        .select("term")
    )


def match_headings(
    citations: DataFrame, terms: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Join each record's ``columns`` to the rows of ``terms`` whose normalized ``term`` matches one of its headings.

    Duplicate headings within a record produce duplicate matches.
    """
    records = citations.select(*columns, col(fields.HEADING_NAMES).alias("term"))
    return lookup_join(
        records.withColumn("term", explode("term")).withColumn("term", fold("term")),
        terms,
        ["term"],
    )


def match_dated_headings(
    citations: DataFrame, terms: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Run ``match_headings``, also returning ``record_id``, ``pmid`` and a ``calendar_date`` to filter by."""
    date = dates.calendar_date().alias("calendar_date")
    matches = match_headings(citations, terms, "record_id", "pmid", date, *columns)
    return matches.withColumn("calendar_date", evaluate_once(col("calendar_date")))


def validate_searches(saved_searches: DataFrame) -> DataFrame:
    """Add ``folded_terms``, ``first_day``, ``last_day`` and a validation ``status`` to each search.

    The status is ``no_terms``, ``bad_dates`` or ``ok``. A reversed date range is valid and matches nothing.
    """
    parsed = saved_searches.withColumns(
        {
            "folded_terms": distinct_normalized("terms"),
            "first_day": dates.period_start("start_date"),
            "last_day": dates.period_end("end_date"),
        }
    )
    has_invalid_date = col("first_day").isNull() | col("last_day").isNull()
    status = (
        when(size("folded_terms") == 0, "no_terms")
        .when(has_invalid_date, "bad_dates")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status)


def search_hits(
    citations: DataFrame, searches: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Run all searches that passed validation in one scan, returning one row per search and matching current record.

    A record matches on any term. ``matched_terms`` counts the terms that matched and ``term_count`` all terms in the
    search. ``columns`` are selected from the record in addition to ``record_id``, ``pmid`` and ``calendar_date``.
    """
    terms = searches.filter(col("status") == "ok").select(
        "search_id",
        "first_day",
        "last_day",
        size("folded_terms").alias("term_count"),
        explode("folded_terms").alias("term"),
    )
    in_date_range = col("calendar_date").between(col("first_day"), col("last_day"))
    matches = (
        match_dated_headings(citations, terms, *columns)
        .filter(in_date_range)
        .drop("first_day", "last_day")
    )
    hits = filter_current_records(matches, citations).groupBy(
        *matches.drop("term").columns
    )
    return hits.agg(count_distinct("term").cast("int").alias("matched_terms"))
