"""Flat views of the nested archive. Each is a single scan without a shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    zip_with,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import has_non_null, contains_value, join_values
from citeflow.functions.text import fold, remove_non_ascii
from citeflow.operators.nested import unnest_values
from citeflow.operators.normalize import NAME_PARTS, author_rows, filter_with_topic
from citeflow.scratch import scratch_path
from citeflow.sinks.publish import store
from citeflow.sources.tables import read_table


def normalize_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archive into the 15-column table with one row per record and author."""
    return author_rows(read_table(spark, data_dir, "citations"))


def normalize_extended(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write author rows for citations with keywords or headings, adding collective name, grants, chemicals and abstract."""
    citations = filter_with_topic(read_table(spark, data_dir, "citations"))
    rows = author_rows(citations, keep=["record_id", "author_no"], extended=True)
    return store(rows, output_dir or scratch_path(spark, "extended-author-rows"))


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's three source dates, and the date and year derived from them for the normalised table."""
    date_strings = dates.format_dates_by_kind()
    return read_table(spark, data_dir, "citations").select(
        "record_id",
        date_strings["ArticleDate"].alias("article_date"),
        date_strings["PubDate"].alias("pub_date"),
        date_strings["MedlineDate"].alias("medline_date"),
        coalesce(*date_strings.values()).alias("publish_date"),
        dates.publication_year_text().alias("year"),
    )


def calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a typed date for each record, supporting numeric months, and flag mismatches with the normalised table."""
    date_strings = dates.format_dates_by_kind(numeric_months=True)
    date_string = coalesce(*date_strings.values())
    return read_table(spark, data_dir, "citations").select(
        "record_id",
        dates.parse_iso_date(date_string).alias("calendar_date"),
        coalesce(
            *(when(date.isNotNull(), kind) for kind, date in date_strings.items())
        ).alias("source"),
        (~date_string.eqNullSafe(dates.publish_date())).alias("month_changed"),
    )


def ascii_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and count the non-ASCII characters in titles and abstracts, for tools without Unicode support."""
    texts = read_table(spark, data_dir, "citations").select(
        "record_id",
        col(fields.TITLE).alias("title"),
        join_values(fields.ABSTRACT_TEXTS).alias("abstract"),
    )
    cleaned = texts.withColumns(
        {
            "ascii_title": remove_non_ascii("title"),
            "ascii_abstract": remove_non_ascii("abstract"),
        }
    )
    removed_count = _total_length("title", "abstract") - _total_length(
        "ascii_title", "ascii_abstract"
    )
    return cleaned.select(
        "record_id", "ascii_title", "ascii_abstract", removed_count.alias("removed")
    )


def _total_length(*texts: str) -> Column:
    return length(concat_ws("", *texts))


def investigator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and investigator, flagging those who are also authors of the record."""
    author_keys = zip_with(
        f"{fields.AUTHORS}.lastname", f"{fields.AUTHORS}.forename", _normalized_name_key
    )
    citations = read_table(spark, data_dir, "citations")
    records = citations.filter(size(fields.INVESTIGATORS) > 0).withColumn(
        "authors", author_keys
    )
    investigator = col("investigator")
    return unnest_values(
        records, fields.INVESTIGATORS, "investigator", "investigator_no"
    ).select(
        "record_id",
        "investigator_no",
        "pmid",
        *(investigator[part].alias(part) for part in NAME_PARTS),
        investigator["affiliationinfo"]["affiliation"].alias("affiliation"),
        contains_value(
            "authors",
            _normalized_name_key(investigator["lastname"], investigator["forename"]),
        ).alias("also_author"),
    )


def _normalized_name_key(lastname: Column, forename: Column) -> Column:
    # Struct equality is null-safe for fields, so two null forenames compare equal.
    return when(
        fold(lastname).isNotNull(),
        struct(fold(lastname).alias("last"), fold(forename).alias("fore")),
    )


def heading_qualifier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subject heading and qualifier; unqualified headings get one row with ``qualifier_no`` 0."""
    headings = unnest_values(
        read_table(spark, data_dir, "citations"),
        fields.HEADINGS,
        "heading",
        "heading_no",
    )
    qualifiers = when(
        has_non_null("heading.qualifiername"), col("heading.qualifiername")
    )
    exploded = headings.select(
        "*", posexplode_outer(qualifiers).alias("place", "qualifier")
    )
    major_topic_flags = array(
        "heading.descriptorname._majortopicyn", "qualifier._majortopicyn"
    )
    return exploded.filter(col("qualifier").isNotNull() | col("place").isNull()).select(
        "record_id",
        "heading_no",
        coalesce(col("place") + 1, lit(0)).alias("qualifier_no"),
        col("heading.descriptorname._ui").alias("heading_id"),
        col("heading.descriptorname._value").alias("heading_name"),
        col("qualifier._ui").alias("qualifier_id"),
        col("qualifier._value").alias("qualifier_name"),
        contains_value(major_topic_flags, lit("Y")).alias("is_major"),
    )
