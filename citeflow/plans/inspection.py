"""Inspect an XML delivery before loading: validation, schema inference, schema drift and year ranges."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    exists,
    size,
    struct,
    translate,
    when,
)

from citeflow.functions import dates, fields
from citeflow.functions.arrays import count_non_null
from citeflow.scratch import materialize, scratch_path
from citeflow.sinks.publish import publishing, set_aside
from citeflow.sources import delivery, schemas, structure, xml
from citeflow.sources.tables import read_table, table_path

_ISSUE_DATE = "Article.Journal.JournalIssue.PubDate"
_ARTICLE_DATE = "Article.ArticleDate"
_NUMERIC_DATE_PATHS = (
    f"{_ISSUE_DATE}.Year",
    f"{_ISSUE_DATE}.Day",
    f"{_ARTICLE_DATE}.Year",
    f"{_ARTICLE_DATE}.Month",
    f"{_ARTICLE_DATE}.Day",
)


def validate_xml_files(
    spark: SparkSession, data_dir: str, faults_path: str | None = None
) -> DataFrame:
    """Validate the baseline before loading, reporting invalid record counts and truncation per file."""
    faults_path = faults_path or scratch_path(spark, "faults")
    return validate_delivery(
        spark, table_path(data_dir, "baseline_files"), faults_path
    ).drop("file_name")


def validate_delivery(
    spark: SparkSession, xml_path: str, faults_path: str, root_tag: str = xml.ROOT_TAG
) -> DataFrame:
    """Count the records in each file that are malformed, lack an integer id or have a non-integer date part.

    ``is_complete`` indicates whether the file ends with the closing root tag. Invalid records are quarantined in
    ``faults_path`` with their source file and failure ``reasons``.
    """

    def split_and_flag_closing_tag(chunks: DataFrame) -> DataFrame:
        closes_root = col("content").rlike(rf"</{re.escape(root_tag)}>\s*\z")
        return xml.split_records(
            chunks.withColumn("closes_root", closes_root), keep_empty=True
        )

    schema = schemas.with_text_leaves(
        xml.load_citation_schema(spark, ["PMID._VALUE", *_NUMERIC_DATE_PATHS])
    )
    # A corrupt gzip file fails a normal load. Validation reads as much as it can and reports the file as incomplete.
    is_unpacked = not delivery.is_packed(xml_path)
    raw_records = xml.read_record_texts(
        spark, xml_path, cut=split_and_flag_closing_tag, ignoreCorruptFiles=is_unpacked
    )
    parsed = xml.parse_records(raw_records, schema)
    validated = materialize(
        parsed.withColumns(
            {"reasons": _failure_reasons(), "is_record": col("xml").isNotNull()}
        )
        .withColumn("xml", when(size("reasons") > 0, col("xml")))
        .drop("record")
    )
    invalid_records = validated.filter(size("reasons") > 0).select(
        "file_no", "file_name", "reasons", "xml"
    )
    set_aside(invalid_records, faults_path, "faulty records")
    per_file = validated.groupBy("file_no", "file_name").agg(
        count_if("is_record").alias("records"),
        count("fault").alias("unreadable"),
        count_if(array_contains("reasons", "no_pmid")).alias("without_pmid"),
        count_if(array_contains("reasons", "bad_date")).alias("bad_dates"),
        bool_or("closes_root").alias("is_complete"),
    )
    defaults = {
        "records": 0,
        "unreadable": 0,
        "without_pmid": 0,
        "bad_dates": 0,
        "is_complete": False,
    }
    return _join_file_inventory(spark, xml_path, per_file).fillna(defaults)


def _failure_reasons() -> Column:
    date_parts = array_compact(
        array(*(f"record.{path}" for path in _NUMERIC_DATE_PATHS))
    )
    no_pmid = when(
        col("record").isNotNull() & _is_not_integer(col("record.PMID._VALUE")),
        "no_pmid",
    )
    return array_compact(
        array("fault", no_pmid, when(exists(date_parts, _is_not_integer), "bad_date"))
    )


def _is_not_integer(text: Column) -> Column:
    return text.try_cast("bigint").isNull()


def _join_file_inventory(
    spark: SparkSession, xml_path: str, per_file: DataFrame
) -> DataFrame:
    # A struct key makes the join null-safe, so files without a number in their name still match.
    join_key = struct("file_no", "file_name")
    file_stats = per_file.withColumn("file", join_key).drop("file_no", "file_name")
    return (
        delivery.file_inventory(spark, xml_path)
        .withColumn("file", join_key)
        .join(file_stats, "file", "left")
        .drop("file")
    )


def file_year_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author row count and the earliest and latest year for each baseline file."""
    return year_ranges(spark, table_path(data_dir, "baseline_files")).drop("file_name")


def year_ranges(spark: SparkSession, xml_path: str) -> DataFrame:
    """Return the year range of each file's author rows, compared as strings, to show which files cover a period."""
    paths = ["PMID", _ARTICLE_DATE, _ISSUE_DATE, "Article.AuthorList.Author.LastName"]
    per_file = (
        xml.filter_valid_records(xml.read_citations(spark, xml_path, paths))
        .withColumns(
            {
                "authors": count_non_null(fields.AUTHORS),
                "year": dates.publication_year_text(),
            }
        )
        .filter(col("authors") > 0)
        .groupBy("file_no", "file_name")
        .agg(
            F.sum("authors").alias("author_rows"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
        )
    )
    return _join_file_inventory(spark, xml_path, per_file).fillna({"author_rows": 0})


def infer_xml_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer and save a single schema for the whole baseline, returning one row per element or attribute path."""
    return infer_schema(
        spark,
        table_path(data_dir, "baseline_files"),
        output_dir or scratch_path(spark, "schema"),
    )


def infer_schema_from_sample(
    spark: SparkSession,
    data_dir: str,
    sampling_ratio: float = 0.05,
    output_dir: str | None = None,
) -> DataFrame:
    """Infer and save the baseline schema from a random sample of records. Rare paths may be missed."""
    output_dir = output_dir or scratch_path(spark, "schema")
    return infer_schema(
        spark, table_path(data_dir, "baseline_files"), output_dir, sampling_ratio
    )


def infer_schema(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    sampling_ratio: float = 1.0,
    row_tag: str = xml.RECORD_TAG,
    seed: int = 0,
) -> DataFrame:
    """Infer the record schema of a delivery and save it as ``schema.json`` and ``schema.txt`` in ``output_dir``.

    Per-path statistics are written to a ``paths`` table in the same directory. Returns each ``path`` with ``is_list``
    and ``value_type``: ``long`` if all values are 64-bit integers, null if it never has a value, otherwise ``string``.
    Only sampled records are parsed.
    """
    if not 0 < sampling_ratio <= 1:
        raise ValueError(
            f"sampling_ratio must be above 0 and at most 1, not {sampling_ratio}"
        )

    def split_and_sample(chunks: DataFrame) -> DataFrame:
        return xml.split_records(chunks, [row_tag]).sample(
            fraction=float(sampling_ratio), seed=seed
        )

    per_file = structure.profile_paths_per_file(
        xml.read_record_texts(spark, xml_path, row_tag, split_and_sample)
    )
    with publishing(spark, output_dir) as staging_dir:
        per_file.groupBy("xpath").agg(*structure.path_stats_aggregates()).write.parquet(
            table_path(staging_dir, "paths")
        )
        _store_schema(read_table(spark, staging_dir, "paths"), staging_dir)
    kind = col("kind")
    return read_table(spark, output_dir, "paths").select(
        _dotted_path(),
        (col("max_repeats") > 1).alias("is_list"),
        when(kind == structure.INTEGER, "long")
        .when(kind == structure.TEXT, "string")
        .alias("value_type"),
    )


def _store_schema(path_stats: DataFrame, output_dir: str) -> None:
    spark = path_stats.sparkSession
    schema = structure.schema_from_paths(path_stats.toLocalIterator())
    schemas.save_schema(spark, schema, f"{output_dir}/schema.json")
    schemas.save_schema_tree(spark, schema, f"{output_dir}/schema.txt")
    if schemas.load_schema(spark, f"{output_dir}/schema.json") != schema:
        raise OSError("the stored schema does not load back as it was inferred")


def _dotted_path() -> Column:
    return translate("xpath", "/@", "._").alias("path")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which baseline elements are rare or change shape between files."""
    return element_drift(spark, table_path(data_dir, "baseline_files"))


def element_drift(
    spark: SparkSession, xml_path: str, row_tag: str = xml.RECORD_TAG
) -> DataFrame:
    """Count the records and files that contain each element path.

    ``changes_shape`` flags elements that repeat in only some files. A schema inferred from one of the other files
    would treat the element as a single value instead of an array and lose data.
    """
    return (
        structure.profile_paths_per_file(
            xml.read_record_texts(spark, xml_path, row_tag)
        )
        .filter(~col("xpath").contains("@"))
        .groupBy(_dotted_path())
        .agg(
            F.sum("records").alias("records"),
            count("*").alias("files"),
            count_if(col("max_repeats") > 1).alias("files_as_list"),
            F.max("max_repeats").cast("int").alias("max_repeats"),
        )
        .withColumn("changes_shape", col("files_as_list").between(1, col("files") - 1))
    )
