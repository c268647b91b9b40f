"""Incrementally apply daily update files to the citation archive and the base table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    rank,
    shiftrightunsigned,
    when,
    xxhash64,
)

from citeflow.config import DEFAULT_START_YEAR, RunConfig
from citeflow.functions import fields
from citeflow.functions.arrays import join_values_or_null
from citeflow.operators.normalize import (
    AUTHOR_ROW_PATHS,
    author_row_lists,
    explode_author_rows,
)
from citeflow.scratch import materialize, scratch_path
from citeflow.sinks.publish import quarantine_if_absent
from citeflow.sinks.ranged_table import DELETED_COLUMN, RangedTable
from citeflow.sources import delivery, xml
from citeflow.sources.schemas import CITATION_SCHEMA, DELETION_SCHEMA, SchemaFile
from citeflow.sources.tables import table_path
from citeflow.sources.updates import (
    CITATION_KEY,
    FIRST_VERSION,
    cut_updates,
    get_latest_changes,
    parse_updates,
)

_PRECEDENCE_COLUMNS = ("update_file_no", DELETED_COLUMN, "record_id")
_FIRST_UPDATE_ID = 2**62
_PMID_BITS, _VERSION_BITS = 49, 12


def read_deletion_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs marked for deletion in the warehouse's update files."""
    return list_deletions(spark, table_path(data_dir, "update_files"))


def list_deletions(spark: SparkSession, xml_path: str) -> DataFrame:
    """Return one row per ID marked for deletion in each update file, ignoring duplicate copies of a file."""
    return xml.read_xml(
        spark,
        xml_path,
        DELETION_SCHEMA,
        xml.DELETION_TAG,
        post_process=_extract_deleted_ids,
    )


def _extract_deleted_ids(notices: DataFrame) -> DataFrame:
    copy_rank = rank().over(
        Window.partitionBy(delivery.file_identity()).orderBy("copy_id")
    )
    deleted_ids = (
        notices.withColumn("copy_no", copy_rank)
        .filter(col("copy_no") == 1)
        .withColumn("id", explode("PMID"))
    )
    return deleted_ids.select(
        "file_no", col("id._VALUE").alias("pmid"), col("id._Version").alias("version")
    )


def apply_update_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the update files into the archive and return one row per remaining citation and version."""
    citations = merge_updates(
        spark,
        table_path(data_dir, "citations"),
        table_path(data_dir, "update_files"),
        output_dir or scratch_path(spark, "current-citations"),
    )
    return citations.select(
        *CITATION_KEY,
        "update_file_no",
        fields.article_title(),
        join_values_or_null(fields.HEADING_IDS).alias("mesh_headings"),
    )


def merge_updates(
    spark: SparkSession,
    archive_path: str,
    xml_path: str,
    output_dir: str,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> DataFrame:
    """Merge update files into the ``citations`` table in the ``output_dir`` warehouse and return its full records.

    Any citation job can read this table. The first run initializes it from the archive; later runs write only
    changes. Each row tracks its source ``update_file_no``, so merges are idempotent and order-independent.
    Malformed records and records without an ID are quarantined in ``rejects``.
    """
    table = _open_or_create_table(
        _with_default_merge_columns(spark.read.parquet(archive_path)),
        table_path(output_dir, "citations"),
    )
    table.merge(_load_latest_changes(spark, xml_path, output_dir, None, schema_file))
    return table.read()


def refresh_base_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: str = DEFAULT_START_YEAR,
) -> DataFrame:
    """Apply the warehouse's update files to the archive's author rows from ``start_year`` onward."""
    output_dir = output_dir or scratch_path(spark, "current-base-table")
    config = RunConfig(table_path(data_dir, "update_files"), output_dir, start_year)
    return merge_into_base_table(spark, table_path(data_dir, "citations"), config)


def merge_into_base_table(
    spark: SparkSession, archive_path: str, config: RunConfig
) -> DataFrame:
    """Merge update files into the base table and return its rows with ``author_no`` and ``update_file_no``.

    The first run normalizes the archive; later runs normalize only the records in their update files. A citation's
    rows are stored together, so an update replaces them all at once. Each start year has a separate table.
    """

    def normalize_citations(citations: DataFrame) -> DataFrame:
        return author_row_lists(
            citations, config.start_year, [*CITATION_KEY, *_PRECEDENCE_COLUMNS]
        )

    path = table_path(config.output_dir, f"author_rows_since_{config.start_year}")
    table = _open_or_create_table(
        normalize_citations(
            _with_default_merge_columns(spark.read.parquet(archive_path))
        ),
        path,
    )
    table.merge(
        normalize_citations(
            _load_latest_changes(
                spark,
                config.xml_path,
                config.output_dir,
                AUTHOR_ROW_PATHS,
                config.schema_file,
            )
        )
    )
    return explode_author_rows(table.read(), ["author_no", "update_file_no"])


def _open_or_create_table(archive: DataFrame, path: str) -> RangedTable:
    return RangedTable.open(archive.sparkSession, path) or RangedTable.create(
        archive, path, CITATION_KEY, _PRECEDENCE_COLUMNS
    )


def _with_default_merge_columns(archive: DataFrame) -> DataFrame:
    return archive.withColumns(
        {
            "version": coalesce("version", lit(FIRST_VERSION)),
            "update_file_no": lit(None).cast("bigint"),
            DELETED_COLUMN: lit(False),
        }
    )


def _load_latest_changes(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    paths: Iterable[str] | None,
    schema_file: SchemaFile,
) -> DataFrame:
    updates = materialize(
        parse_updates(
            xml.read_record_texts(spark, xml_path, cut=cut_updates), paths, schema_file
        )
    )
    rejects_path = (
        f"{output_dir}/rejects/delivery={delivery.fingerprint(spark, xml_path)}"
    )
    quarantine_if_absent(
        xml.filter_rejected_records(updates), rejects_path, "unusable updates"
    )
    return get_latest_changes(updates).withColumns(
        {"update_file_no": col("file_no"), "record_id": _updated_record_id()}
    )


def _updated_record_id() -> Column:
    """Derive a record ID from the citation key alone, stable across runs and greater than any archive ID."""
    pmid = col("pmid")
    version = col("version")
    key_bits = _PMID_BITS + _VERSION_BITS
    key_in_range = pmid.between(0, 2**_PMID_BITS - 1) & version.between(
        0, 2**_VERSION_BITS - 1
    )
    hashed_key = 2**key_bits + shiftrightunsigned(
        xxhash64(pmid, version), 64 - key_bits
    )
    return _FIRST_UPDATE_ID + when(
        key_in_range, pmid * 2**_VERSION_BITS + version
    ).otherwise(hashed_key)
