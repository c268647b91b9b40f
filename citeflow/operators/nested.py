"""Helpers for exploding and flattening array columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, posexplode, struct

from citeflow.functions.arrays import flatten_arrays
from citeflow.functions.text import ColumnOrName, as_column


def unnest(
    df: DataFrame, array_col: ColumnOrName, element_col: str, position_col: str
) -> DataFrame:
    """Explode an array into one row per element with its 1-based position, keeping null elements."""
    exploded = df.select("*", posexplode(array_col).alias(position_col, element_col))
    return exploded.withColumn(position_col, col(position_col) + 1)


def unnest_values(
    df: DataFrame, array_col: ColumnOrName, element_col: str, position_col: str
) -> DataFrame:
    """Like ``unnest``, but drop null elements while preserving the original positions."""
    return unnest(df, array_col, element_col, position_col).filter(
        col(element_col).isNotNull()
    )


def flatten_column(df: DataFrame, column: str, field: str | None = None) -> DataFrame:
    """Flatten an array-of-arrays column, optionally extracting one ``field`` from its structs.

    Unlike exploding twice and regrouping by key, this preserves every row and its element order and
    avoids a shuffle.
    """
    flattened = flatten_arrays(column)
    return df.withColumn(column, flattened if field is None else flattened[field])


def stack_lists(df: DataFrame, arrays: Mapping[str, ColumnOrName]) -> DataFrame:
    """Unpivot named string arrays into one row per element, with its ``text`` and the array's name as ``field``."""
    structs = (
        struct(lit(name).alias("field"), as_column(texts).alias("texts"))
        for name, texts in arrays.items()
    )
    return (
        df.select("*", inline(array(*structs)))
        .withColumn("text", explode("texts"))
        .drop("texts")
    )
