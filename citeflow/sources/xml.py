"""Read and parse XML records using a stored schema.

Files are split into raw record strings that are parsed independently, so a parse error affects only one record.
Spark's ``xml`` file source parses each file as a single document instead: it cannot split the file and does not
return the raw text of a corrupt record.

A record spans its start tag to its end tag and is valid if that text is well-formed. Values are decoded and trimmed,
and empty values become null. Inline tags within a value are stripped and their text is preserved.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    from_xml,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from citeflow.functions.arrays import evaluate_once
from citeflow.operators.partitioning import repartition_for_compute
from citeflow.sinks.publish import REJECT_COLUMN
from citeflow.sources import markup, schemas
from citeflow.sources.delivery import Paths, scan_delivery, has_skewed_splits
from citeflow.sources.schemas import CITATION_SCHEMA, FULL_CITATION_SCHEMA, SchemaFile

ROOT_TAG = "MedlineCitationSet"
RECORD_TAG = "MedlineCitation"
DELETION_TAG = "DeleteCitation"
HEADING_NAME_PATH = "MeshHeadingList.MeshHeading.DescriptorName._VALUE"

_MALFORMED = "_malformed_record"
_PARSER_OPTIONS = {"columnNameOfCorruptRecord": _MALFORMED, "nullValue": ""}
_RECORDS_PER_RUN = 64
_REJECT_COLUMNS = ("file_no", "file_name", "fault", "xml")


def split_records(
    chunks: DataFrame, row_tags: Sequence[str] = (RECORD_TAG,), keep_empty: bool = False
) -> DataFrame:
    """Split the chunks of a delivery into one row per record, with the raw text in ``xml``.

    ``copy_id`` distinguishes duplicate deliveries of a file, and ``position`` orders records within a copy and row
    tag. With ``keep_empty``, a chunk with no records produces one row with a null ``xml``.
    """
    raw_records = concat(
        *(
            regexp_extract_all("content", lit(markup.record_pattern(tag)), 0)
            for tag in row_tags
        )
    )
    explode = posexplode_outer if keep_empty else posexplode
    return (
        chunks.withColumn("chunk_no", monotonically_increasing_id())
        .select(
            "*",
            coalesce("path_id", "chunk_no").alias("copy_id"),
            explode(raw_records).alias("record_no", "xml"),
        )
        .withColumn(
            "position",
            struct("block_start", (col("chunk_no") + col("record_no")).alias("serial")),
        )
        .drop("content", "path_id", "block_start", "chunk_no", "record_no")
    )


def repartition_records(raw_records: DataFrame) -> DataFrame:
    """Repartition raw records across all cores in short contiguous runs, so a small file stays in one partition."""
    return repartition_for_compute(
        raw_records, "copy_id", floor(col("position.serial") / _RECORDS_PER_RUN)
    )


def read_record_texts(
    spark: SparkSession,
    path: Paths,
    row_tag: str = RECORD_TAG,
    cut: Callable[[DataFrame], DataFrame] | None = None,
    **reader_options: str | bool,
) -> DataFrame:
    """Read a delivery as raw XML records. If given, ``cut`` is used instead of ``split_records`` for ``row_tag``.

    Parsing is far more expensive than reading, so records are repartitioned when skewed input splits would leave the
    work to a few tasks. A delivery of many similarly sized files is not shuffled.
    """
    chunks = scan_delivery(spark.read.options(**reader_options), path, row_tag)
    raw_records = cut(chunks) if cut else split_records(chunks, [row_tag])
    return (
        repartition_records(raw_records)
        if has_skewed_splits(spark, path)
        else raw_records
    )


def has_end_tag(row_tag: str = RECORD_TAG) -> Column:
    """Return whether the raw record in ``xml`` ends with its end tag."""
    return col("xml").endswith(f"</{row_tag}>")


def parse_leaves_as_text(schema: StructType) -> Column:
    """Parse ``xml`` into the structure of ``schema``, reading every leaf field as a string.

    Spark's parser fails the whole record on the first type mismatch, so types are applied afterwards by
    ``cast_to_schema``.
    """
    text_schema = schemas.with_text_leaves(schema).add(_MALFORMED, StringType())
    return from_xml(
        _strip_markup(col("xml"), schemas.get_text_element_names(schema)),
        text_schema,
        _PARSER_OPTIONS,
    )


def is_well_formed(xml: Column) -> Column:
    """Return whether a raw record is well-formed as a standalone XML document."""
    return from_xml(xml, f"{_MALFORMED} string", _PARSER_OPTIONS)[_MALFORMED].isNull()


def _strip_markup(xml: Column, text_elements: set[str]) -> Column:
    # The parser keeps only the last text node of mixed content. Stripping tags could make a malformed record look
    # valid, so the few records that need stripping are validated first.
    should_strip = markup.may_have_inline_markup(xml, text_elements) & is_well_formed(
        xml
    )
    return when(should_strip, markup.strip_inline_markup(xml, text_elements)).otherwise(
        xml
    )


def detect_fault(parsed: Column, row_tag: str) -> Column:
    """Classify the output of ``parse_leaves_as_text`` as ``cut_off`` or ``malformed``, or null if it is valid."""
    return when(~has_end_tag(row_tag), "cut_off").when(
        parsed[_MALFORMED].isNotNull(), "malformed"
    )


def cast_to_schema(parsed: Column, schema: StructType) -> Column:
    """Cast the output of ``parse_leaves_as_text`` to the names and types of ``schema``, nulling only invalid values."""
    return parsed.dropFields(_MALFORMED).try_cast(schema)


def parse_records(
    raw_records: DataFrame, schema: StructType, row_tag: str = RECORD_TAG
) -> DataFrame:
    """Parse raw records, adding a ``fault`` column and a ``record`` struct that is null when ``fault`` is set."""
    return (
        raw_records.withColumn("record", evaluate_once(parse_leaves_as_text(schema)))
        .withColumn("fault", detect_fault(col("record"), row_tag))
        .withColumn(
            "record",
            evaluate_once(
                when(col("fault").isNull(), cast_to_schema(col("record"), schema))
            ),
        )
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records whose ``fault`` is null."""
    return parsed.filter(col("fault").isNull()).drop("fault", "xml")


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the rejected records with their source file, ``fault`` and raw XML."""
    return parsed.filter(col("fault").isNotNull()).select(*_REJECT_COLUMNS)


def with_reject_column(parsed: DataFrame) -> DataFrame:
    """Add a ``reject`` struct with the source file, ``fault`` and raw XML of rejected records; null for valid ones."""
    reject = when(col("fault").isNotNull(), struct(*_REJECT_COLUMNS))
    return parsed.withColumn(REJECT_COLUMN, reject).drop("fault", "xml")


def read_xml(
    spark: SparkSession,
    path: Paths,
    schema_file: SchemaFile,
    row_tag: str,
    post_process: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the valid ``row_tag`` elements of any XML dataset using a stored schema, then apply ``post_process``.

    The schema's fields follow the columns ``file_no``, ``file_name``, ``copy_id`` and ``position``.
    """
    parsed = parse_records(
        read_record_texts(spark, path, row_tag),
        schemas.load_schema(spark, schema_file),
        row_tag,
    )
    records = filter_valid_records(parsed).select(
        "file_no", "file_name", "copy_id", "position", "record.*"
    )
    return records.transform(post_process) if post_process else records


def load_citation_schema(
    spark: SparkSession,
    paths: Iterable[str] | None = None,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> StructType:
    """Load a citation schema, conform it to the archive's types and nesting, and optionally prune it to ``paths``.

    This makes an inferred or pruned schema behave like the bundled one. Requested fields that it lacks are read as
    null; without ``paths``, the same applies to missing archive fields.
    """
    full_schema = schemas.load_schema(spark, FULL_CITATION_SCHEMA)
    schema = schemas.conform_schema(
        schemas.load_schema(spark, schema_file), full_schema
    )
    if paths is None:
        return schemas.add_missing_fields(
            schema, schemas.load_schema(spark, CITATION_SCHEMA)
        )
    return schemas.prune_schema(schemas.add_missing_fields(schema, full_schema), paths)


def as_archive_columns(parsed: DataFrame) -> DataFrame:
    """Expand the ``record`` struct, which must contain ``PMID``, into the columns of the ``citations`` table."""
    schema = schemas.with_lower_case_names(parsed.schema["record"].dataType)
    record = col("record")
    columns = {"pmid": record["pmid"]["_value"], "version": record["pmid"]["_version"]}
    nested = {name: record[name] for name in schema.names if name != "pmid"}
    if (
        "medlinejournalinfo" in nested
        and "nlmuniqueid" in schema["medlinejournalinfo"].dataType.names
    ):
        columns["journal_id"] = nested["medlinejournalinfo"]["nlmuniqueid"]
        if len(schema["medlinejournalinfo"].dataType) > 1:
            nested["medlinejournalinfo"] = nested["medlinejournalinfo"].dropFields(
                "nlmuniqueid"
            )
    return (
        parsed.withColumn("record", record.cast(schema))
        .withColumns(columns | nested)
        .drop("record")
    )


def parse_citations(
    raw_records: DataFrame,
    schema: StructType,
    irregular_schema: StructType | None = None,
) -> DataFrame:
    """Parse raw citation records into archive columns. Only records with a ``fault`` retain their ``xml``.

    Elements in ``irregular_schema``, which do not fit those columns, are preserved intact in ``as_delivered``.
    """
    parsed = as_archive_columns(parse_records(raw_records, schema))
    if irregular_schema:
        parsed = parsed.withColumn(
            "as_delivered", evaluate_once(parse_leaves_as_text(irregular_schema))
        )
        irregular_fields = cast_to_schema(
            col("as_delivered"), schemas.with_lower_case_names(irregular_schema)
        )
        parsed = parsed.withColumn(
            "as_delivered", when(col("fault").isNull(), irregular_fields)
        )
    return parsed.withColumn("xml", when(col("fault").isNotNull(), col("xml")))


def read_citations(
    spark: SparkSession,
    path: Paths,
    paths: Iterable[str] | None = None,
    schema_file: SchemaFile = CITATION_SCHEMA,
) -> DataFrame:
    """Read and parse a citation delivery, optionally pruned to the nested field ``paths``.

    Use ``filter_valid_records`` and ``filter_rejected_records`` to split the result.
    """
    return parse_citations(
        read_record_texts(spark, path), load_citation_schema(spark, paths, schema_file)
    )
