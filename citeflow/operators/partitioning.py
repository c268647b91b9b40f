"""Partition sizing and key salting to balance work across cores, even with skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, spark_partition_id, when, xxhash64

from citeflow.functions.text import ColumnOrName
from citeflow.session import get_size_setting_bytes

# Keys with more than this fraction of all rows are salted. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.01
_SALTS_PER_CORE = 4
_INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_for_compute(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by near-unique ``keys`` before a stage that is compute-heavy relative to its data size.

    AQE would coalesce such a stage into a few tasks. This uses at least one partition per core, and more as the
    input grows.
    """
    return df.repartition(max(core_count(df), _partition_count_for_input(df)), *keys)


def partition_count_for_work(
    df: DataFrame, total_work: float, work_per_task: int
) -> int:
    """Return a partition count that bounds per-task work, rounded up to a multiple of the core count for even load."""
    return core_count(df) * max(
        1, math.ceil(total_work / work_per_task / core_count(df))
    )


def _partition_count_for_input(df: DataFrame) -> int:
    """Derive a partition count from the size of the source tables, or use the session's setting if it is unknown."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )
    if input_bytes >= get_size_setting_bytes(spark, "spark.sql.defaultSizeInBytes"):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return input_bytes // _INPUT_BYTES_PER_PARTITION


def salt_count(
    df: DataFrame, keys: Sequence[str], hot_key_hashes: list[int] | None = None
) -> Column:
    """Return an expression for the number of salt buckets per key: 1, unless the key is hot in ``df``.

    If ``hot_key_hashes`` is not provided, hot keys are detected in a single shuffle-free pass that returns at most
    ``1 / HOT_KEY_SHARE`` hashes.
    """
    if hot_key_hashes is None:
        hot_key_hashes = (
            df.select(_hash_keys(keys).alias("digest"))
            .freqItems(["digest"], HOT_KEY_SHARE)
            .first()[0]
        )
    return when(
        _hash_keys(keys).isin(hot_key_hashes), _SALTS_PER_CORE * core_count(df)
    ).otherwise(1)


def find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return at most ``1 / HOT_KEY_SHARE`` hot key hashes from a materialized table with each key's ``count``."""
    total = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = key_counts.filter(col("count") > HOT_KEY_SHARE * total).select(
        _hash_keys(keys)
    )
    return [key_hash for (key_hash,) in hot_keys.collect()]


def _hash_keys(keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).cast("string") for key in keys))


def salt(df: DataFrame, keys: Sequence[str], num_salts: Column) -> Column:
    """Return a per-row salt in ``[0, num_salts)`` that is stable across task retries.

    Citation rows are salted by ``record_id``, which still lets Spark prune their nested columns. Other rows are salted
    by their source partition id, which splits a key even if all its rows are identical.
    """
    has_row_id = ("record_id", "bigint") in df.dtypes and "record_id" not in keys
    return pmod(F.hash("record_id") if has_row_id else spark_partition_id(), num_salts)
