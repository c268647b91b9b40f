"""Warehouse table access. A warehouse is a directory of named Parquet tables, each a file or a directory of files.

Tables that receive upserts are stored as a ``RangedTable`` and are read through the same interface.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeflow.sinks.ranged_table import RangedTable
from citeflow.sources.schemas import prune_schema


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in a warehouse directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than raw files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, paths: Iterable[str] | None = None
) -> DataFrame:
    """Read the warehouse table ``name``, optionally pruned to the nested field ``paths``.

    Spark prunes nested columns automatically unless a job references whole array elements, for example to count the
    non-null ones. Such jobs should pass ``paths`` explicitly.
    """
    if ranged_table := RangedTable.open(spark, table_path(data_dir, name)):
        return ranged_table.read(paths)
    df = spark.read.parquet(table_path(data_dir, name))
    if paths is None:
        return df
    return spark.read.schema(prune_schema(df.schema, paths)).parquet(
        table_path(data_dir, name)
    )


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows and a DDL schema, using Arrow so reads need no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(values, to_arrow_schema(schema)), schema)
