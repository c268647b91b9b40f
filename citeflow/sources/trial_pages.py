"""Read and parse crawled clinical trial registry pages: JSON responses of the form ``{"trials": [...]}``."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.streaming import DataStreamReader

from citeflow.functions.arrays import evaluate_once
from citeflow.operators.grouping import latest_per_key
from citeflow.operators.nested import unnest_values
from citeflow.sinks.publish import REJECT_COLUMN
from citeflow.sources.delivery import file_number, scanned_file_name
from citeflow.sources.tables import is_table

PAGE_SIZE = 50
ENTRY_ORDER = ("fetched_at", "page_id", "entry_no")
PAGE_TABLE_SCHEMA = "page_id bigint, crawl_id bigint, page_from bigint, fetched_at timestamp, body string"

# JSON keys vary between pages. A shared schema aligns them by name and fills missing fields with null.
ENTRY_SCHEMA = """
    nct_id string, brief_title string, brief_summary string, start_date string, completion_date string,
    overall_status string, interventions array<struct<intervention_name: string>>
"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_WITH_BRACE = r'"(?:\{|\\u007[bB])'


def scan_pages(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the crawler's Parquet table of requests, or a directory or glob with one JSON file per page.

    For JSON files, ``page_id`` is the last number in the file name and ``fetched_at`` is the modification time.
    """
    if is_table(path):
        return reader.schema(PAGE_TABLE_SCHEMA).parquet(path)
    return reader.text(path, wholetext=True).select(
        file_number(scanned_file_name()).alias("page_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add a ``trials`` array with the JSON text of each element, or null for elements that are not objects.

    A page is valid if its body is a valid JSON object whose ``trials`` is an array. Invalid pages get a null
    ``trials`` and are the only ones that retain their ``body``.
    """
    # Spark's parser stops after the first JSON value. Append a checksum sentinel, which the body cannot spoof, to
    # force validation of the entire text.
    body = col("body")
    checksum = xxhash64("body").cast("string")
    wrapped_body = concat(lit("["), body, lit(', {"seal": "'), checksum, lit('"}]'))
    envelope = from_json(
        wrapped_body, "array<struct<trials: array<string>, seal: string>>", _STRICT_JSON
    )
    elements = when(
        get("envelope", 1)["seal"] == checksum, get("envelope", 0)["trials"]
    )
    # String elements are returned unquoted, so mask their leading brace to distinguish them from objects.
    masked = from_json(
        regexp_replace(body, _STRING_WITH_BRACE, '"x'), "trials array<string>"
    )["trials"]
    type_probes = when(body.rlike(_STRING_WITH_BRACE), masked).otherwise(elements)
    objects = zip_with(
        elements, type_probes, lambda text, probe: when(probe.startswith("{"), text)
    )
    return (
        pages.withColumn("envelope", evaluate_once(envelope))
        .withColumn("trials", evaluate_once(objects))
        .withColumn("body", when(col("trials").isNull(), col("body")))
        .drop("envelope")
    )


def filter_bad_pages(parsed: DataFrame) -> DataFrame:
    """Return the invalid pages, whose body is missing, truncated or an error response."""
    return parsed.filter(col("trials").isNull()).drop("trials")


def extract_trial_ids() -> Column:
    """Return the ``nct_id`` at each array position of a parsed page, or null for an invalid page."""
    return transform(
        "trials", lambda entry: from_json(entry, "nct_id string")["nct_id"]
    )


def explode_entries(parsed: DataFrame) -> DataFrame:
    """Explode valid pages into one row per trial object, with its position in ``entry_no``. Dates remain strings."""
    return _parse_entries(unnest_values(parsed, "trials", "json", "entry_no"))


def explode_entries_with_rejects(parsed: DataFrame) -> DataFrame:
    """Return the rows of ``explode_entries``, plus one row per invalid page with the page in a ``reject`` struct."""
    is_invalid = col("trials").isNull()
    pages = parsed.withColumn(
        REJECT_COLUMN, when(is_invalid, struct(*parsed.drop("trials").columns))
    )
    return _parse_entries(
        unnest_values(pages, coalesce("trials", lit(["{}"])), "json", "entry_no"),
        REJECT_COLUMN,
    )


def _parse_entries(raw_entries: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        raw_entries.withColumn("entry", evaluate_once(from_json("json", ENTRY_SCHEMA)))
        .select("page_id", "fetched_at", "entry_no", "entry.*", *extra_columns)
        .withColumn("intervention_names", col("interventions.intervention_name"))
        .drop("interventions")
    )


def get_latest_entries(pages: DataFrame, *columns: str) -> DataFrame:
    """Parse raw pages and return the given columns of the latest entry for each ``nct_id``."""
    entries = (
        explode_entries(parse_pages(pages))
        .dropna(subset="nct_id")
        .select("nct_id", *ENTRY_ORDER, *columns)
    )
    return latest_per_key(entries, ["nct_id"], ENTRY_ORDER).select("nct_id", *columns)
