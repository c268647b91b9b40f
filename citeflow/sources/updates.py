"""Parse update files, which contain new and revised citations followed by deletion notices."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from citeflow.functions.arrays import evaluate_once
from citeflow.operators.grouping import latest_per_key
from citeflow.sources import xml
from citeflow.sources.schemas import (
    CITATION_SCHEMA,
    DELETION_SCHEMA,
    SchemaFile,
    load_schema,
)

CITATION_KEY = ("pmid", "version")
FIRST_VERSION = 1


def cut_updates(chunks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Split update files into citation records and deletion notices in a single scan."""
    return xml.split_records(chunks, [xml.RECORD_TAG, xml.DELETION_TAG], keep_empty)


def parse_updates(
    raw_records: DataFrame,
    paths: Iterable[str] | None = None,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> DataFrame:
    """Parse the output of ``cut_updates``: citations into archive columns, deletion notices into a ``deleted`` array.

    A well-formed record without an integer PMID cannot be applied, so its ``fault`` is set to ``no_pmid``. Only
    rejected rows retain their ``xml``.
    """
    record_schema = xml.load_citation_schema(
        raw_records.sparkSession, paths, schema_file
    )
    notice_schema = load_schema(raw_records.sparkSession, DELETION_SCHEMA)
    is_notice = col("is_notice")
    fault = col("fault")
    record = col("parsed.record")
    notice = col("parsed.notice")
    parsed_update = struct(
        when(~is_notice, xml.parse_leaves_as_text(record_schema)).alias("record"),
        when(is_notice, xml.parse_leaves_as_text(notice_schema)).alias("notice"),
    )
    syntax_fault = when(
        is_notice, xml.detect_fault(notice, xml.DELETION_TAG)
    ).otherwise(xml.detect_fault(record, xml.RECORD_TAG))
    return (
        raw_records.withColumn(
            "is_notice", col("xml").startswith(f"<{xml.DELETION_TAG}")
        )
        .withColumn("parsed", evaluate_once(parsed_update))
        .withColumn("fault", syntax_fault)
        .withColumn(
            "deleted",
            when(fault.isNull(), xml.cast_to_schema(notice, notice_schema)["PMID"]),
        )
        .withColumn(
            "record",
            evaluate_once(
                when(fault.isNull(), xml.cast_to_schema(record, record_schema))
            ),
        )
        .drop("parsed")
        .transform(xml.as_archive_columns)
        .withColumn(
            "fault", coalesce(fault, when(~is_notice & col("pmid").isNull(), "no_pmid"))
        )
        .withColumn("xml", when(fault.isNotNull(), col("xml")))
    )


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per ``(pmid, version)`` in parsed updates, with ``file_no`` and ``is_deleted``.

    Changes are ordered by ``file_no``, regardless of arrival time. Within a file, deletions apply after all records.
    A missing version defaults to ``FIRST_VERSION``.
    """
    record_key = struct(col("pmid").alias("_VALUE"), col("version").alias("_Version"))
    target_keys = when(col("is_notice"), col("deleted")).otherwise(array(record_key))
    changes = (
        xml.filter_valid_records(updates)
        .withColumn("target", explode(target_keys))
        .withColumns(
            {
                "pmid": col("target._VALUE"),
                "version": coalesce("target._Version", lit(FIRST_VERSION)),
            }
        )
        .filter(col("pmid").isNotNull())
        .withColumnRenamed("is_notice", "is_deleted")
        .drop("target", "deleted", "file_name", "published_at")
    )
    return latest_per_key(
        changes, CITATION_KEY, ["file_no", "is_deleted", "position"]
    ).drop("position")
