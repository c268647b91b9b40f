"""Publication trends by journal, country, funding agency, author count and team size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    rank,
    size,
    struct,
    transform,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import count_non_null, has_non_null
from citeflow.functions.text import fold, normalize_or_unknown
from citeflow.operators.grouping import most_frequent
from citeflow.operators.nested import unnest
from citeflow.operators.profile import SKETCH_BITS
from citeflow.operators.versions import RECENCY_COLUMNS, current_records
from citeflow.sources.tables import read_table

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def journal_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citation and author counts by journal and year, using the journal's most frequent title that year."""
    field_paths = [
        "journal_id",
        fields.JOURNAL_TITLE,
        fields.HEADING_IDS,
        f"{fields.AUTHORS}.lastname",
        *fields.DATE_PATHS,
    ]
    citations = current_records(
        read_table(
            spark, data_dir, "citations", ["pmid", *RECENCY_COLUMNS, *field_paths]
        ),
        journal_id="journal_id",
        year=dates.publication_year(),
        title=fields.JOURNAL_TITLE,
        authors=count_non_null(fields.AUTHORS),
        is_indexed=has_non_null(fields.HEADING_IDS),
    )
    title_counts = (
        citations.dropna(subset=["journal_id", "year"])
        .groupBy("journal_id", "year", "title")
        .agg(
            count("*").alias("uses"),
            F.sum("authors").alias("authors"),
            count_if("is_indexed").alias("indexed"),
        )
    )
    return title_counts.groupBy("journal_id", "year").agg(
        most_frequent("title", "uses").alias("journal_title"),
        F.sum("uses").alias("citations"),
        F.sum("authors").alias("author_entries"),
        (F.sum("authors") / F.sum("uses")).alias("mean_authors"),
        F.sum("indexed").alias("indexed"),
    )


def country_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations by year and journal country, with each country's share and rank within the year."""
    citations = current_records(
        read_table(spark, data_dir, "citations"),
        year=dates.publication_year(),
        country=normalize_or_unknown(fields.JOURNAL_COUNTRY),
    )
    counts = (
        citations.dropna(subset="year")
        .groupBy("year", "country")
        .agg(count("*").alias("citations"))
    )
    year_window = Window.partitionBy("year")
    return counts.withColumns(
        {
            "share": col("citations") / F.sum("citations").over(year_window),
            "rank": rank().over(year_window.orderBy(desc("citations"))),
        }
    )


def grant_agency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citation, distinct grant and co-funded citation counts for each agency, along with its year range."""
    grants = transform(
        array_compact(fields.GRANTS),
        lambda grant: struct(
            normalize_or_unknown(grant["agency"]).alias("agency"),
            fold(grant["grantid"]).alias("id"),
        ),
    )
    citations = current_records(
        read_table(spark, data_dir, "citations"),
        year=dates.publication_year(),
        grants=grants,
    )
    flagged_citations = citations.withColumn(
        "is_cofunded", size(array_distinct("grants.agency")) > 1
    )
    # Count each citation once per agency by using only the agency's first grant entry.
    is_first_for_agency = array_position("grants.agency", col("grant.agency")) == col(
        "grant_no"
    )
    return (
        unnest(flagged_citations, "grants", "grant", "grant_no")
        .groupBy("grant.agency")
        .agg(
            count_if(is_first_for_agency).alias("citations"),
            count_distinct("grant.id").alias("grants"),
            count_if(is_first_for_agency & col("is_cofunded")).alias("cofunded"),
            *dates.year_range_aggs(),
        )
    )


def approx_authors_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly and cumulative counts of distinct author names using HyperLogLog sketches."""
    records = read_table(spark, data_dir, "citations").withColumn(
        "year", dates.publication_year()
    )
    names = records.select(
        "year", explode(fields.author_names()).alias("name")
    ).dropna()
    sketches = names.groupBy("year").agg(
        hll_sketch_agg("name", SKETCH_BITS).alias("sketch")
    )
    # The unpartitioned window is safe because there is only one sketch per year.
    cumulative_authors = hll_sketch_estimate(
        hll_union_agg("sketch").over(Window.orderBy("year"))
    )
    return sketches.select(
        "year",
        hll_sketch_estimate("sketch").alias("authors"),
        cumulative_authors.alias("authors_to_date"),
    )


def team_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the author count per record for each year."""
    records = read_table(
        spark, data_dir, "citations", [*fields.DATE_PATHS, f"{fields.AUTHORS}.lastname"]
    )
    team_sizes = records.select(
        dates.publication_year().alias("year"),
        count_non_null(fields.AUTHORS).alias("size"),
    )
    quantiles = percentile_approx("size", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        team_sizes.filter(col("year").isNotNull() & (col("size") > 0))
        .groupBy("year")
        .agg(
            count("*").alias("records"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("size").alias("max_authors"),
        )
    )
