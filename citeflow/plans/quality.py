"""Data quality checks on the loaded archive: column profiles, duplicate ids, and missing names, dates and fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substring,
    when,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import count_non_null, has_non_null
from citeflow.operators.joins import salted_join, union_all
from citeflow.operators.nested import unnest_values
from citeflow.operators.normalize import author_rows
from citeflow.operators.profile import profile_by_type, profile_integers, profile_text
from citeflow.operators.versions import current_record_id
from citeflow.sources.schemas import prune_schema
from citeflow.sources.tables import read_table


def profile_author_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the normalised table, with exact counts."""
    return profile_text(author_rows(read_table(spark, data_dir, "citations")))


def profile_table(
    spark: SparkSession, path: str, column: str | None = None
) -> DataFrame:
    """Profile one or all columns of any Parquet table, treating values as strings."""
    return profile_text(spark.read.parquet(path), column and [column])


def profile_typed_tables(
    spark: SparkSession, data_dir: str, tables: str = "citations,trial_pages,drugs"
) -> DataFrame:
    """Profile the named tables' leaf fields by type: numeric, temporal, string (by length) and boolean (by count)."""
    return union_all(
        profile_by_type(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in tables.split(",")
    )


def profile_typed_table(
    spark: SparkSession,
    path: str,
    columns: str | None = None,
    date_column: str | None = None,
) -> DataFrame:
    """Profile the fields of any Parquet table, flat or nested, by data type.

    ``columns`` is a comma-separated list of dotted paths to profile. ``date_column`` names a string column to parse
    as ``yyyy-MM-dd`` before profiling.
    """
    df = spark.read.parquet(path)
    if columns:
        df = spark.read.schema(prune_schema(df.schema, columns.split(","))).parquet(
            path
        )
    return profile_by_type(
        df.withColumn(date_column, dates.parse_timestamp(date_column))
        if date_column
        else df
    )


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ids and numeric date fields of the archive in one pass, with approximate distinct counts."""
    columns = {name: name for name in ("pmid", "version", "journal_id")}
    columns |= {
        f"articledate.{part}": f"{fields.ARTICLE_DATE}.{part}"
        for part in ("year", "month", "day")
    }
    columns |= {
        f"pubdate.{part}": f"{fields.ISSUE_DATE}.{part}" for part in ("year", "day")
    }
    return profile_integers(read_table(spark, data_dir, "citations"), columns)


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate citation ids, with their distinct version, title and file counts and their current record id."""
    records = read_table(spark, data_dir, "citations").select(
        "pmid", "version", "record_id", "file_no", col(fields.TITLE).alias("title")
    )
    # Each distinct count shuffles its rows again, so filter out the many single-record ids first.
    duplicate_ids = (
        records.groupBy("pmid").count().filter(col("count") > 1).select("pmid")
    )
    # Each column is wrapped in a struct so that null counts as a distinct value.
    distinct_count_columns = {
        "versions": "version",
        "titles": "title",
        "files": "file_no",
    }
    return (
        salted_join(records, duplicate_ids, ["pmid"], "left_semi")
        .groupBy("pmid")
        .agg(
            count("*").alias("records"),
            *(
                count_distinct(struct(column)).alias(name)
                for name, column in distinct_count_columns.items()
            ),
            current_record_id().alias("current_record_id"),
        )
    )


def nameless_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author rows with no last name, classified as ``collective`` or ``incomplete``."""
    name_paths = [
        f"{fields.AUTHORS}.{part}"
        for part in ("lastname", "forename", "collectivename")
    ]
    records = read_table(
        spark, data_dir, "citations", ["record_id", "pmid", *name_paths]
    )
    with_counts = records.withColumn(
        "named_authors", count_non_null(f"{fields.AUTHORS}.lastname")
    )
    authors = unnest_values(with_counts, fields.AUTHORS, "author", "author_no")
    return authors.filter(col("author.lastname").isNull()).select(
        "record_id",
        "author_no",
        "pmid",
        col("author.collectivename").alias("collective_name"),
        "author.forename",
        when(col("author.collectivename").isNotNull(), "collective")
        .otherwise("incomplete")
        .alias("kind"),
        "named_authors",
    )


def publish_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count author rows by publication month, with separate groups for ``missing`` and ``invalid`` date strings."""
    paths = [*fields.DATE_PATHS, f"{fields.AUTHORS}.lastname"]
    records = read_table(spark, data_dir, "citations", paths).select(
        dates.publish_date().alias("text"),
        count_non_null(fields.AUTHORS).alias("authors"),
    )
    month = substring("text", 1, len("yyyy-MM"))
    period = (
        when(col("text").isNull(), "missing")
        .when(col("date").isNull(), "invalid")
        .otherwise(month)
    )
    return (
        records.filter(col("authors") > 0)
        .withColumn("date", dates.parse_iso_date("text"))
        .groupBy(period.alias("period"))
        .agg(
            F.sum("authors").alias("author_rows"),
            count("*").alias("records"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def field_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field completeness by year, including records without authors, which the normalised table omits."""
    array_columns = {
        "with_authors": fields.AUTHORS,
        "with_affiliation": fields.affiliations(),
        "with_identifier": f"{fields.AUTHORS}.identifier._value",
        "with_abstract": fields.ABSTRACT_TEXTS,
        "with_headings": fields.HEADING_IDS,
        "with_keywords": fields.keywords(),
    }
    year = coalesce(dates.publication_year().cast("string"), lit("unknown"))
    return (
        read_table(spark, data_dir, "citations")
        .groupBy(year.alias("year"))
        .agg(
            count("*").alias("records"),
            *(
                count_if(has_non_null(array_columns[name])).alias(name)
                for name in array_columns
            ),
        )
    )
