"""Flatten and aggregate free-text keywords, which each record stores as an array of keyword groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    lag,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import (
    count_non_null,
    distinct_normalized,
    explode_keep_null,
    join_values_or_null,
    join_values,
)
from citeflow.functions.text import fold
from citeflow.operators.grouping import join_in_order, top_per_group
from citeflow.operators.joins import join_by_key
from citeflow.operators.nested import flatten_column, unnest
from citeflow.operators.versions import current_records
from citeflow.scratch import materialize_with_metric
from citeflow.sources.tables import read_table

_RECORDS_PER_RUN = 10_000

# At this size, the error of the frequent-items sketch is below 0.05% of all occurrences.
_TRACKED_KEYWORDS = 10_000
_SKETCH_GROUPS = 64
_FREQUENT_SHARE = 0.0015


def flatten_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each record's keywords across all groups into one string. Keeps every record and needs no shuffle."""
    records = flatten_column(_keyword_groups(spark, data_dir), "groups", field="_value")
    return records.withColumn("keywords", join_values("groups")).drop("groups")


def flatten_keywords_by_regrouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exploded keyword rows into one string per record, or null if the record has no keywords.

    Use this approach after row-level keyword transformations. Otherwise ``flatten_keywords`` is cheaper.
    """
    concatenated = join_in_order("keyword", struct("group_no", "keyword_no"))
    keywords_by_record = (
        keyword_rows(spark, data_dir)
        .groupBy("record_id")
        .agg(concatenated.alias("keywords"))
    )
    return join_by_key(
        _keyword_groups(spark, data_dir).drop("groups"),
        keywords_by_record,
        ["record_id"],
    )


def keyword_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per keyword, with its group and keyword positions."""
    groups = unnest(
        read_table(spark, data_dir, "citations"), "keywordlist", "group", "group_no"
    )
    return unnest(groups, "group.keyword", "element", "keyword_no").select(
        "record_id",
        "group_no",
        "keyword_no",
        "pmid",
        col("group._owner").alias("owner"),
        col("element._value").alias("keyword"),
        col("element._majortopicyn").alias("major_topic"),
    )


def keyword_rows_keep_null(
    spark: SparkSession, data_dir: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per keyword. Null arrays yield a null keyword, as do empty arrays if ``keep_empty`` is set."""
    return (
        _keyword_groups(spark, data_dir)
        .withColumn("group", explode_keep_null("groups", keep_empty))
        .withColumn("keyword", explode_keep_null("group._value", keep_empty))
        .drop("groups", "group")
    )


def _keyword_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citations").select(
        "record_id",
        "pmid",
        fields.article_title(),
        col("keywordlist.keyword").alias("groups"),
    )


def regroup_keywords_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the keywords of all records per citation id in load order, keeping the first record's title.

    Aggregates in two stages to handle skew. Buckets of consecutive records are concatenated first, so sorting a hot
    key is spread over many tasks and the final stage only concatenates the partial results.
    """
    records = read_table(spark, data_dir, "citations").select(
        "pmid",
        "record_id",
        floor(col("record_id") / _RECORDS_PER_RUN).alias("run"),
        fields.article_title(),
        join_values_or_null(fields.keywords()).alias("keywords"),
        count_non_null(fields.keywords()).alias("keyword_count"),
    )
    aggregates = (
        F.min("record_id").alias("record_id"),
        min_by("article_title", "record_id").alias("article_title"),
        join_in_order("keywords", "record_id").alias("keywords"),
        F.sum("keyword_count").alias("keyword_count"),
    )
    return (
        records.groupBy("pmid", "run")
        .agg(*aggregates)
        .groupBy("pmid")
        .agg(*aggregates)
        .drop("record_id")
    )


def rising_keywords(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each year's top keywords by year-over-year increase in citations."""
    citations = current_records(
        read_table(spark, data_dir, "citations"),
        year=dates.publication_year(),
        keywords=distinct_normalized(fields.keywords()),
    )
    occurrences = citations.filter(col("year").isNotNull()).select(
        "year", explode("keywords").alias("keyword")
    )
    window = Window.partitionBy("keyword").orderBy("year")
    previous = when(
        lag("year").over(window) + 1 == col("year"), lag("citations").over(window)
    ).otherwise(0)
    yearly_counts = (
        occurrences.groupBy("year", "keyword")
        .agg(F.count("*").alias("citations"))
        .withColumn("previous", previous)
    )
    gain = col("citations") - col("previous")
    top_keywords = top_per_group(
        yearly_counts.filter(gain > 0), ["year"], [gain.desc(), "keyword"], count
    )
    return top_keywords.select("year", "rank", "keyword", "citations", "previous")


def frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent keywords: all with at least 0.2% of occurrences, and none with less than 0.1%.

    Each task shuffles a fixed-size sketch instead of its long tail of rare keywords. Sketches are merged in
    several groups, so that no single task has to merge them all.
    """
    raw_keywords = read_table(spark, data_dir, "citations").select(
        explode(fields.keywords()).alias("text")
    )
    occurrences = raw_keywords.select(
        fold("text").alias("keyword"),
        (spark_partition_id() % _SKETCH_GROUPS).alias("group"),
    )
    top_k = expr(
        f"approx_top_k(keyword, {_TRACKED_KEYWORDS}, {_TRACKED_KEYWORDS})"
    ).alias("leaders")
    groups, total = materialize_with_metric(
        occurrences.dropna().groupBy("group").agg(top_k, F.count("*").alias("uses")),
        F.sum("uses"),
    )
    return (
        groups.select(inline("leaders"))
        .groupBy(col("item").alias("keyword"))
        .agg(F.sum("count").alias("approx_count"))
        .filter(col("approx_count") >= _FREQUENT_SHARE * total)
        .withColumn("total", lit(total).cast("bigint"))
    )
