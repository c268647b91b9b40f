"""Per-group selection and concatenation helpers that reduce skewed groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from citeflow.functions.arrays import join_values_or_null
from citeflow.functions.text import ColumnOrName, as_column


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    Partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    """
    values = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(max_by(values, struct(*order)).alias("latest"))
        .select(*keys, "latest.*")
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group sorted by ``order``, with a 1-based ``rank`` column.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most ``limit`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def collect_in_order(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Collect non-null values into an array sorted deterministically by ``order``. Group size must be bounded."""
    value = as_column(value)
    entry = when(
        value.isNotNull(), struct(as_column(order).alias("order"), value.alias("value"))
    )
    return sort_array(collect_list(entry))["value"]


def join_in_order(text: ColumnOrName, order: ColumnOrName) -> Column:
    """Concatenate non-null strings in ``order``, or return null if there are none. Group size must be bounded."""
    return join_values_or_null(collect_in_order(text, order))


def most_frequent(value_col: str, weight_col: str) -> Column:
    """Return the group's non-null value with the greatest weight, breaking ties by the smallest value."""
    return min_by(
        value_col, when(col(value_col).isNotNull(), struct(-col(weight_col), value_col))
    )
