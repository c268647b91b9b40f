"""Join and union helpers that handle data skew and inputs of unknown size."""

import functools
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
)

from citeflow.operators.partitioning import salt, salt_count

BROADCAST_LIMIT_SETTING = "spark.citeflow.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 1024 * 1024
_BYTES_PER_ROW_HEADER = 48


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is below the broadcast limit. Triggers a Spark job."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    row_bytes = octet_length(struct(*df.columns).cast("string")) + _BYTES_PER_ROW_HEADER
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < limit


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is expected to be small, such as a vocabulary.

    Uses a broadcast join if ``lookup_df`` is small enough, and a salted join otherwise. ``lookup_df`` is evaluated
    twice, so materialise it first if it is expensive to compute.
    """
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` of any size with few rows per key.

    Hot keys are salted across many tasks, and the matching lookup rows are replicated for each salt value.
    Detecting hot keys takes an extra pass over ``df``, so materialise it first if it is expensive to compute, or call
    ``find_hot_keys`` on its key counts and pass the result as ``hot``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the copies of unmatched table rows"
        )
    num_salts = salt_count(df, keys, hot)
    salt_col = unique_column_name(df, "salt")
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        df.withColumn(salt_col, salt(df, keys, num_salts))
        .join(replicated, [*keys, salt_col], how)
        .drop(salt_col)
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def join_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join on ``keys``, raising ``ValueError`` if any non-key column names collide."""
    common_columns = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    if collisions := sorted(common_columns - {key.lower() for key in keys}):
        raise ValueError(
            f"columns on both sides that are not keys: {', '.join(collisions)}"
        )
    return left.join(right, list(keys), how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("nothing to unite")
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
