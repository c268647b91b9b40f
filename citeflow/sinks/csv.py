"""CSV readers and writers that round-trip losslessly, except that empty strings are read back as null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citeflow.sinks.publish import publishing
from citeflow.sources.schemas import load_schema, save_schema

SCHEMA_FILE = "_schema.json"

# Quotes are doubled as in RFC 4180. By default Spark would escape them with a backslash and trim values.
_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so keep each file small enough for a single read task.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **writer_options: str
) -> None:
    """Write CSV files with headers to a new directory."""
    options = {
        **_DIALECT,
        "emptyValue": "",
        "maxRecordsPerFile": _ROWS_PER_FILE,
        **writer_options,
    }
    rows.write.options(**options).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Recursively read ``write_csv`` output under ``path``, failing if a header does not match the schema."""
    options = {
        **_DIALECT,
        "multiLine": True,
        "recursiveFileLookup": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.options(**options).schema(schema).csv(path)


def write_csv_with_schema(rows: DataFrame, path: str) -> None:
    """Write CSV files and their schema to a new directory."""
    with publishing(rows.sparkSession, path) as staging_dir:
        write_csv(rows, staging_dir)
        save_schema(rows.sparkSession, rows.schema, f"{staging_dir}/{SCHEMA_FILE}")


def read_csv_with_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export using the column names and types from its schema file."""
    return read_csv(spark, path, load_schema(spark, f"{path}/{SCHEMA_FILE}"))
