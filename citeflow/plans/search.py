"""Search citations by subject heading, free text and PMID."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    when,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import (
    distinct_normalized,
    distinct_values,
    contains_value,
)
from citeflow.functions.text import fold
from citeflow.operators import subjects
from citeflow.operators.grouping import latest_per_key, top_per_group
from citeflow.operators.hierarchy import with_narrower_headings
from citeflow.operators.joins import join_by_key, lookup_join, salted_join
from citeflow.operators.mentions import find_mentions
from citeflow.operators.nested import stack_lists
from citeflow.operators.normalize import AUTHOR_ROW_PATHS, author_rows
from citeflow.operators.versions import RECENCY_COLUMNS, filter_current_records
from citeflow.scratch import materialize, materialize_with_metric, scratch_path
from citeflow.session import bulk_file_listing
from citeflow.sinks.publish import publishing, set_aside, store
from citeflow.sources import xml
from citeflow.sources.tables import create_inline_table, read_table, table_path

logger = logging.getLogger(__name__)


def drug_search_dataset(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "drug",
    start_date: str = "2013",
    end_date: str = "2015",
) -> DataFrame:
    """Return author rows for baseline records indexed with a target drug and published in the date range."""
    terms = subjects.get_terms_for_list(
        read_table(spark, data_dir, "search_terms"), list_name
    )
    return _matching_author_rows(
        table_path(data_dir, "baseline_files"), terms, start_date, end_date
    )


def search_delivery(
    spark: SparkSession,
    xml_path: str,
    start_date: str,
    end_date: str,
    terms: Sequence[str],
) -> DataFrame:
    """Return author rows for XML records with any heading name in ``terms``, and log the matching record count.

    Both dates are inclusive and formatted as ``yyyy`` or ``yyyy/MM/dd``.
    """
    terms_df = create_inline_table(spark, [(term,) for term in terms], "term string")
    return _matching_author_rows(
        xml_path,
        terms_df.select(fold("term").alias("term")).dropna(),
        start_date,
        end_date,
    )


def _matching_author_rows(
    xml_path: str, terms: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    in_date_range = dates.published_between(start_date, end_date)
    if terms.isEmpty():
        raise ValueError("a search needs at least one term")
    records = xml.read_citations(
        terms.sparkSession, xml_path, [*AUTHOR_ROW_PATHS, xml.HEADING_NAME_PATH]
    )
    valid_records = xml.filter_valid_records(records).withColumns(dates.year_and_date())
    matches = subjects.match_headings(
        valid_records.filter(in_date_range), terms, "*"
    ).drop("term", "year", "calendar_date")
    distinct_matches, match_count = materialize_with_metric(
        matches.distinct(), count("*")
    )
    logger.info("%d records match the search", match_count)
    return author_rows(distinct_matches)


def run_saved_searches(
    spark: SparkSession, data_dir: str, invalid_path: str | None = None
) -> DataFrame:
    """Run all saved searches together, returning citations with any of a search's headings in its date range.

    Invalid searches are written to ``invalid_path`` with the reason in ``status``; valid searches still run.
    """
    searches = _load_saved_searches(spark, data_dir)
    set_aside(
        _filter_invalid_searches(searches),
        invalid_path or scratch_path(spark, "invalid-searches"),
        "invalid searches",
    )
    hits = subjects.search_hits(read_table(spark, data_dir, "citations"), searches)
    return hits.select("search_id", "pmid", "matched_terms", "calendar_date")


def archive_search_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches_path: str | None = None,
) -> DataFrame:
    """Export author rows from the archive for each saved search, or for each search in ``searches_path``.

    Writes three tables to ``output_dir``: ``author_rows`` (partitioned by ``search_id``), ``hit_counts`` (per valid
    search, including hits without authors) and ``invalid`` (invalid searches with the rejection reason).
    """
    citations = read_table(spark, data_dir, "citations")
    searches = subjects.validate_searches(
        spark.read.parquet(searches_path or table_path(data_dir, "saved_searches"))
    )
    hits_by_record = subjects.search_hits(citations, searches).groupBy("record_id")
    hits = materialize(hits_by_record.agg(collect_list("search_id").alias("search_id")))
    # Normalize each citation only once, even if it matches multiple searches.
    rows = author_rows(
        lookup_join(citations, hits, ["record_id"]),
        keep=["search_id", "record_id", "author_no"],
    )
    rows = rows.withColumn("search_id", explode("search_id"))
    nonzero_counts = (
        hits.select(explode("search_id").alias("search_id"))
        .groupBy("search_id")
        .agg(count("*").alias("hits"))
    )
    hit_counts = join_by_key(
        searches.filter(col("status") == "ok").select("search_id"),
        nonzero_counts,
        ["search_id"],
    ).fillna(0)
    output_dir = output_dir or scratch_path(spark, "search-datasets")
    with publishing(spark, output_dir) as staging_dir:
        rows.hint("rebalance", "search_id").write.partitionBy("search_id").parquet(
            table_path(staging_dir, "author_rows")
        )
        hit_counts.write.parquet(table_path(staging_dir, "hit_counts"))
        set_aside(
            _filter_invalid_searches(searches),
            table_path(staging_dir, "invalid"),
            "invalid searches",
        )
    with bulk_file_listing(spark):
        return (
            spark.read.schema(rows.schema)
            .parquet(table_path(output_dir, "author_rows"))
            .select(*rows.columns)
        )


def _filter_invalid_searches(searches: DataFrame) -> DataFrame:
    return searches.filter(col("status") != "ok").select(
        "search_id", "status", "terms", "start_date", "end_date"
    )


def count_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations matching each saved search; ``hits`` is null for an invalid search."""
    searches = _load_saved_searches(spark, data_dir)
    counts = (
        subjects.search_hits(read_table(spark, data_dir, "citations"), searches)
        .groupBy("search_id")
        .count()
    )
    hit_count = when(col("status") == "ok", coalesce("count", lit(0)))
    return join_by_key(searches, counts, ["search_id"]).select(
        "search_id", "status", hit_count.alias("hits")
    )


def search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run saved searches with AND instead of OR, returning citations that match all of a search's headings."""
    citations = read_table(spark, data_dir, "citations")
    hits = subjects.search_hits(
        citations, _load_saved_searches(spark, data_dir), fields.article_title()
    )
    return hits.filter(col("matched_terms") == col("term_count")).select(
        "search_id", "pmid", "article_title"
    )


def search_top20(spark: SparkSession, data_dir: str, page_size: int = 20) -> DataFrame:
    """Return the top ``page_size`` hits per saved search, ranked by matched term count and then by recency."""
    citations = read_table(spark, data_dir, "citations")
    rank_order = [desc("matched_terms"), desc("calendar_date"), desc("pmid")]
    hits = subjects.search_hits(citations, _load_saved_searches(spark, data_dir))
    top_hits = materialize(top_per_group(hits, ["search_id"], rank_order, page_size))
    # Join titles after selecting the top hits to avoid shuffling a title with every hit.
    hits_with_titles = lookup_join(
        citations.select("record_id", fields.article_title()), top_hits, ["record_id"]
    )
    return hits_with_titles.select(
        "search_id", "rank", "pmid", "matched_terms", "calendar_date", "article_title"
    )


def _load_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return subjects.validate_searches(read_table(spark, data_dir, "saved_searches"))


def search_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2018-04-30",
    days: int = 1095,
    list_name: str = "disease",
) -> DataFrame:
    """Find citations on the target diseases published on ``as_of`` or up to ``days`` days earlier."""
    citations = read_table(spark, data_dir, "citations")
    terms = subjects.get_terms_for_list(
        read_table(spark, data_dir, "search_terms"), list_name
    )
    matches = subjects.match_dated_headings(citations, terms, fields.article_title())
    matches_with_age = matches.withColumn(
        "days_ago", datediff(lit(datetime.date.fromisoformat(as_of)), "calendar_date")
    )
    recent_matches = filter_current_records(
        matches_with_age.filter(col("days_ago").between(0, days)).drop("term"),
        citations,
    ).distinct()
    return recent_matches.select("pmid", "calendar_date", "days_ago", "article_title")


def search_any_field(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "drug",
    start_date: str = "2016",
    end_date: str = "2018",
) -> DataFrame:
    """Search titles, abstracts, headings and keywords for the target drugs, and flag which fields match."""
    citations = read_table(spark, data_dir, "citations")
    terms = subjects.get_terms_for_list(
        read_table(spark, data_dir, "search_terms"), list_name
    )
    citations_in_range = citations.withColumns(dates.year_and_date()).filter(
        dates.published_between(start_date, end_date)
    )
    texts = stack_lists(citations_in_range, fields.searchable_texts())
    return (
        filter_current_records(find_mentions(texts, terms), citations)
        .groupBy("record_id", "term", "pmid")
        .agg(
            *(
                bool_or(col("field") == field).alias(f"in_{field}")
                for field in fields.searchable_texts()
            )
        )
        .drop("record_id")
    )


def search_with_narrower_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by each term list's headings and their descendants; ``distance`` is the minimum depth below a term."""
    citations = read_table(spark, data_dir, "citations")
    terms = subjects.distinct_search_terms(read_table(spark, data_dir, "search_terms"))
    expanded_headings = materialize(
        with_narrower_headings(terms, read_table(spark, data_dir, "heading_tree"))
    )
    citation_headings = citations.select(
        "record_id", "pmid", explode(fields.HEADING_IDS).alias("heading_id")
    )
    return (
        filter_current_records(
            lookup_join(citation_headings, expanded_headings, ["heading_id"]), citations
        )
        .groupBy("record_id", "list_name", "pmid")
        .agg(F.min("distance").alias("distance"))
        .drop("record_id")
    )


def term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations matching each configured term by heading, chemical or keyword."""
    citations = read_table(spark, data_dir, "citations")
    terms = subjects.distinct_search_terms(read_table(spark, data_dir, "search_terms"))
    label_fields = {
        "by_heading": fields.HEADING_NAMES,
        "by_chemical": fields.CHEMICAL_NAMES,
        "by_keyword": fields.keywords(),
    }
    labels = (
        citations.select(
            "record_id",
            *(
                distinct_normalized(texts).alias(name)
                for name, texts in label_fields.items()
            ),
        )
        .withColumn("term", explode(distinct_values(concat(*label_fields))))
        .withColumns({name: contains_value(name, col("term")) for name in label_fields})
    )
    counts = (
        filter_current_records(
            lookup_join(labels, terms, ["term"], "left_semi"), citations
        )
        .groupBy("term")
        .agg(
            *(count_if(name).alias(name) for name in label_fields),
            count("*").alias("by_any"),
        )
    )
    return (
        join_by_key(terms, counts, ["term"])
        .select("list_name", "term", *label_fields, "by_any")
        .fillna(0)
    )


def fetch_by_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up the requested citations, returning one row per request and PMID with a ``found`` flag.

    The full current record of each match is written to ``output_dir``, deduplicated across requests.
    """
    citations = read_table(spark, data_dir, "citations")
    requests = (
        read_table(spark, data_dir, "id_requests")
        .select("request_id", "pmid")
        .dropna(subset="pmid")
    )
    matches = lookup_join(
        citations, requests.select("pmid").distinct(), ["pmid"], "left_semi"
    )
    latest_records = latest_per_key(matches, ["pmid"], RECENCY_COLUMNS).select(
        *citations.columns
    )
    summaries = store(
        latest_records, output_dir or scratch_path(spark, "fetched-citations")
    ).select(
        "pmid",
        "record_id",
        "version",
        fields.article_title(),
        col(fields.JOURNAL_TITLE).alias("journal_title"),
    )
    results = salted_join(requests.distinct(), summaries, ["pmid"], "left")
    is_found = col("record_id").isNotNull().alias("found")
    return results.select(
        "request_id", "pmid", is_found, *summaries.drop("pmid").columns
    )
