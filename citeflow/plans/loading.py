"""Load XML deliveries as author rows, as the persisted base table, or as a nested table for downstream jobs.

``xml_path`` is a file, directory or glob of plain and gzipped XML files, or a Parquet table of such files.
"""

import functools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from citeflow import __version__, filesystem
from citeflow.config import DEFAULT_START_YEAR, RunConfig
from citeflow.functions import dates, fields
from citeflow.functions.arrays import (
    count_elements,
    flatten_arrays,
    join_values_or_null,
)
from citeflow.operators import normalize
from citeflow.operators.joins import lookup_join
from citeflow.operators.normalize import AUTHOR_ROW_PATHS, AUTHOR_ROW_SCHEMA
from citeflow.plans.inspection import infer_schema
from citeflow.scratch import materialize, scratch_path
from citeflow.sinks.publish import (
    REJECT_COLUMN,
    publishing,
    set_aside,
    write_with_rejects,
)
from citeflow.sinks.single_file import write_single_file
from citeflow.sinks.xml import DOCUMENT_HEAD, DOCUMENT_TAIL
from citeflow.sources import delivery, schemas, xml
from citeflow.sources.schemas import (
    CITATION_SCHEMA,
    FULL_CITATION_SCHEMA,
    SchemaFile,
    load_schema,
    save_schema,
)
from citeflow.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

FUNDING_PATHS = (
    "PMID._VALUE",
    "Article.Journal.Title",
    "Article.GrantList.Grant.Agency",
    "MeshHeadingList.MeshHeading.QualifierName._UI",
)
# Number of bits Spark uses for the row index within a partition.
_ROW_BITS = 33


def load_author_rows(
    spark: SparkSession,
    xml_path: str,
    rejects_path: str | None = None,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> DataFrame:
    """Read citation XML with a saved schema into the 15-column table, one row per valid record and author.

    If ``rejects_path`` is set, malformed records are written there with their file name, without parsing the
    input a second time. Otherwise they are dropped and nothing is written.
    """
    parsed = xml.read_citations(spark, xml_path, AUTHOR_ROW_PATHS, schema_file)
    if rejects_path:
        parsed = materialize(parsed)
        set_aside(
            xml.filter_rejected_records(parsed), rejects_path, "unreadable records"
        )
    return normalize.author_rows(xml.filter_valid_records(parsed))


def infer_prune_and_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer and prune the schema of the warehouse's baseline files, then use it to load their author rows."""
    output_dir = output_dir or scratch_path(spark, "inferred-load")
    xml_path = table_path(data_dir, "baseline_files")
    return load_under_inferred_schema(
        spark, xml_path, f"{output_dir}/schema", table_path(output_dir, "rejects")
    )


def load_under_inferred_schema(
    spark: SparkSession, xml_path: str, schema_dir: str, rejects_path: str | None = None
) -> DataFrame:
    """Load author rows using the delivery's inferred schema, pruned to the required field paths.

    The first load saves ``schema.json`` and ``author_rows.json`` in ``schema_dir``, and later loads reuse them.
    The output does not depend on the inferred types or nesting.
    """
    pruned_file = f"{schema_dir}/author_rows.json"
    if not filesystem.exists(spark, pruned_file):
        inferred_schema = load_schema(
            spark, _inferred_schema_file(spark, xml_path, schema_dir)
        )
        paths = schemas.present_paths(inferred_schema, AUTHOR_ROW_PATHS)
        with publishing(spark, pruned_file) as staging_path:
            save_schema(
                spark,
                schemas.prune_schema(inferred_schema, paths) if paths else StructType(),
                staging_path,
            )
    return load_author_rows(spark, xml_path, rejects_path, pruned_file)


def _inferred_schema_file(spark: SparkSession, xml_path: str, schema_dir: str) -> str:
    if not filesystem.exists(spark, schema_dir):
        infer_schema(spark, xml_path, schema_dir)
    return f"{schema_dir}/schema.json"


def build_base_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_year: str = DEFAULT_START_YEAR,
) -> DataFrame:
    """Build the base table (author rows from ``start_year`` onwards) from the warehouse's baseline files."""
    output_dir = output_dir or scratch_path(spark, "base-table")
    return run_base_table(
        spark, RunConfig(table_path(data_dir, "baseline_files"), output_dir, start_year)
    )


def build_configured_table(spark: SparkSession, config_file: str) -> DataFrame:
    """Build the base table from a TOML config that sets ``xml_path``, ``output_dir`` and ``start_year``."""
    return run_base_table(spark, RunConfig.load(spark, config_file))


def run_base_table(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Write and return the author rows from the configured start year onwards, reusing any existing output."""
    schema = xml.load_citation_schema(spark, AUTHOR_ROW_PATHS, config.schema_file)
    transform = functools.partial(base_table_rows, start_year=config.start_year)
    snapshot_dir = _load_if_absent(
        spark,
        config.xml_path,
        schema,
        config.output_dir,
        "author_rows",
        transform,
        str(config.start_year),
    )
    return spark.read.schema(AUTHOR_ROW_SCHEMA).parquet(
        table_path(snapshot_dir, "author_rows")
    )


def base_table_rows(
    records: DataFrame, start_year: str | int, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode parsed records into author rows from ``start_year`` onwards, plus one row per rejected record."""
    author_arrays = normalize.author_row_lists(
        records, start_year, [*keep, REJECT_COLUMN]
    )
    return normalize.explode_author_rows(
        author_arrays, [*keep, REJECT_COLUMN], keep_empty=col(REJECT_COLUMN).isNotNull()
    )


def _load_if_absent(
    spark: SparkSession,
    xml_path: str,
    schema: StructType,
    output_dir: str,
    table: str,
    shape: Callable[[DataFrame], DataFrame],
    *settings: str,
    irregular: StructType | None = None,
) -> str:
    # Key the output directory by a fingerprint of the input and settings so that later runs can reuse it.
    schema_jsons = [
        struct_type.json() for struct_type in (schema, irregular) if struct_type
    ]
    snapshot_dir = f"{output_dir}/edition-{delivery.fingerprint(spark, xml_path, __version__, *schema_jsons, *settings)}"
    if filesystem.exists(spark, snapshot_dir):
        logger.info("input and settings are unchanged; reusing %s", snapshot_dir)
        return snapshot_dir
    records = xml.with_reject_column(
        xml.parse_citations(xml.read_record_texts(spark, xml_path), schema, irregular)
    )
    with publishing(spark, snapshot_dir) as staging_dir:
        write_with_rejects(
            shape(records),
            table_path(staging_dir, table),
            table_path(staging_dir, "rejects"),
            "unreadable records",
        )
    logger.info("stored %s", snapshot_dir)
    return snapshot_dir


def ensure_nested_corpus(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> str:
    """Parse a delivery into a typed, nested ``citations`` table if it is absent, and return the output directory.

    The table has every field of the schema. The directory also contains a ``rejects`` table and can be passed as
    ``data_dir`` to jobs that read citations.
    """
    return _store_corpus(
        spark,
        xml_path,
        output_dir,
        xml.load_citation_schema(spark, schema_file=schema_file),
    )


def _store_corpus(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    schema: StructType,
    irregular: StructType | None = None,
) -> str:
    def with_record_ids(records: DataFrame) -> DataFrame:
        # The high bits of an id hold the split's index in the file listing; the low bits, the row index in its task.
        with_offsets = lookup_join(
            records,
            materialize(delivery.assign_first_slots(spark, xml_path)),
            ["copy_id"],
            "left",
        )
        split_index = col("first_slot") + delivery.slot_in_file(
            spark, col("position.block_start")
        )
        record_id = split_index * 2**_ROW_BITS + col("position.serial") % 2**_ROW_BITS
        columns = records.drop(
            "file_name", "published_at", "copy_id", "position"
        ).columns
        return with_offsets.select(
            record_id.alias("record_id"), *(f"`{name}`" for name in columns)
        )

    return _load_if_absent(
        spark,
        xml_path,
        schema,
        output_dir,
        "citations",
        with_record_ids,
        irregular=irregular,
    )


def store_full_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the warehouse's baseline files with all their fields, and return each record's less common fields."""
    output_dir = output_dir or scratch_path(spark, "full-records")
    return store_full_delivery(
        spark, table_path(data_dir, "baseline_files"), output_dir
    )


def store_full_delivery(
    spark: SparkSession, xml_path: str, output_dir: str, schema_file: str | None = None
) -> DataFrame:
    """Store a delivery as a nested table with all its fields, and return the fields that the archive omits.

    ``schema_file`` must cover the delivery; if omitted, a schema is inferred and saved in ``output_dir``. Known fields
    conform to the schema that other jobs expect. If the delivery repeats a single-valued element or adds attributes
    to a scalar, an extra ``as_delivered`` column preserves the whole element under its usual path.
    """
    schema_file = schema_file or _inferred_schema_file(
        spark, xml_path, f"{output_dir}/schema-{delivery.fingerprint(spark, xml_path)}"
    )
    delivery_schema = xml.load_citation_schema(spark, schema_file=schema_file)
    reference_schema = load_schema(spark, FULL_CITATION_SCHEMA)
    nonconforming_schema = schemas.get_nonconforming_schema(
        load_schema(spark, schema_file), reference_schema
    )
    snapshot_dir = _store_corpus(
        spark,
        xml_path,
        output_dir,
        schemas.add_missing_fields(delivery_schema, reference_schema),
        nonconforming_schema,
    )
    array_paths = {
        "publication_types": "article.publicationtypelist.publicationtype._value",
        "publication_type_ids": "article.publicationtypelist.publicationtype._ui",
        "citation_subsets": "citationsubset",
        "other_ids": "otherid._value",
        "gene_symbols": "genesymbollist.genesymbol",
        "space_flight_missions": "spaceflightmission",
        "languages": "article.language",
        "abstract": fields.ABSTRACT_TEXTS,
    }
    return read_table(spark, snapshot_dir, "citations").select(
        "file_no",
        "pmid",
        "version",
        col("_status").alias("status"),
        col("article._pubmodel").alias("pub_model"),
        col("article.pagination.medlinepgn").alias("pages"),
        dates.date_from_parts("daterevised").alias("date_revised"),
        col("numberofreferences").alias("number_of_references"),
        *(join_values_or_null(path).alias(name) for name, path in array_paths.items()),
        count_elements(f"{fields.AUTHORS}.lastname").alias("authors"),
    )


def store_nested_corpus(
    spark: SparkSession,
    xml_path: str,
    output_dir: str,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> DataFrame:
    """Parse a delivery once into a nested table, and return each stored record's ids, year, title and array sizes."""
    return read_table(
        spark,
        ensure_nested_corpus(spark, xml_path, output_dir, schema_file),
        "citations",
    ).select(
        "file_no",
        "pmid",
        "version",
        "journal_id",
        dates.publication_year().alias("year"),
        fields.article_title(),
        count_elements(f"{fields.AUTHORS}.lastname").alias("authors"),
        count_elements(fields.HEADING_IDS).alias("headings"),
        count_elements(fields.keywords()).alias("keywords"),
    )


def read_paths(
    spark: SparkSession,
    xml_path: str,
    pruned_schema_file: str,
    paths: Sequence[str],
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> DataFrame:
    """Prune a saved schema to ``paths``, write it to ``pruned_schema_file`` and use it to read the XML."""
    save_schema(
        spark, xml.load_citation_schema(spark, paths, schema_file), pruned_schema_file
    )
    return xml.read_xml(spark, xml_path, pruned_schema_file, xml.RECORD_TAG)


def read_with_pruned_schema(
    spark: SparkSession, data_dir: str, pruned_schema_file: str | None = None
) -> DataFrame:
    """Read only the journal, the funding agencies and the heading qualifiers of each baseline record."""
    pruned_schema_file = (
        pruned_schema_file or f"{scratch_path(spark, 'schema')}/funding.json"
    )
    return read_paths(
        spark, table_path(data_dir, "baseline_files"), pruned_schema_file, FUNDING_PATHS
    ).select(
        col("PMID._VALUE").alias("pmid"),
        col("Article.Journal.Title").alias("journal_title"),
        join_values_or_null("Article.GrantList.Grant.Agency").alias("agencies"),
        join_values_or_null(
            flatten_arrays("MeshHeadingList.MeshHeading.QualifierName")["_UI"]
        ).alias("qualifier_ids"),
    )


def merge_delivery(spark: SparkSession, xml_path: str, merged_file: str) -> None:
    """Merge a delivery into one uncompressed XML file, in no particular order, skipping records with no end tag."""
    raw_records = xml.split_records(
        delivery.scan_delivery(spark.read, xml_path, xml.RECORD_TAG)
    )
    write_single_file(
        raw_records.filter(xml.has_end_tag()).select("xml"),
        merged_file,
        DOCUMENT_HEAD,
        DOCUMENT_TAIL,
    )


def read_merged_file(
    spark: SparkSession, data_dir: str, merged_file: str | None = None
) -> DataFrame:
    """Merge the baseline into one XML file, read it in parallel and return ids, title and author count per record."""
    merged_file = merged_file or f"{scratch_path(spark, 'merged')}/all.xml"
    merge_delivery(spark, table_path(data_dir, "baseline_files"), merged_file)
    paths = ["PMID", "Article.ArticleTitle", "Article.AuthorList.Author.LastName"]
    return xml.filter_valid_records(
        xml.read_citations(spark, merged_file, paths)
    ).select(
        "pmid",
        "version",
        fields.article_title(),
        count_elements(fields.AUTHORS).alias("authors"),
    )
