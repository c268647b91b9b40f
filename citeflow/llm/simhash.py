"""Near-duplicate detection using SimHash fingerprints and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Two fingerprints within Hamming distance ``d`` differ in at most ``d // 2`` bits of their upper segment or in at most
``(d - 1) // 2`` bits of their lower segment. Each fingerprint is therefore indexed by both segments and probes the
small Hamming balls around them, and the candidates are verified on all 64 bits. Oversized buckets are recursively
indexed on the remaining bits instead of being scanned. No matching pair is missed, and no probe returns more than
``bucket_limit`` candidates.
"""

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from citeflow.functions.text import ColumnOrName
from citeflow.llm.batches import sliced_udf
from citeflow.llm.columns import content_hash, to_valid_utf8
from citeflow.operators.components import connected_components
from citeflow.operators.joins import unique_column_name, lookup_join, salted_join
from citeflow.scratch import materialize, materialize_with_metric

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_LIMIT = 128

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace, and
    only A to Z are lower-cased. Repeated shingles count each time, a text shorter than a shingle is treated as a single
    shingle, and a null text or one without words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [
            _compute_fingerprint(data.lower().split(), shingle_words)
            for data in texts.cast(pa.binary()).to_pylist()
        ]

    return sliced_udf(compute_fingerprints, "long")(to_valid_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, so null and empty texts form one group.
    Duplicate rows are preserved. Rows with null ids are grouped like any other, and a group with only null ids has a
    null ``component_id``. Other columns are not returned.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select(col(id_col).alias("id"), fingerprint))
    grouped = _with_group_min(fingerprints, col("id"), max_distance)
    return grouped.select(
        col("id").alias(id_col), "fingerprint", col("least").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from ``find_near_duplicate_groups``, preserving all columns.

    Null ids sort last, ties are broken by content hash, and only one copy of a duplicated row is kept.
    """
    row_key = content_hash(
        concat_ws(":", to_valid_utf8(id_col), to_valid_utf8(text_col))
    )
    sort_key = struct(
        isnull(id_col).alias("unnamed"),
        col(id_col).alias("id"),
        row_key.alias("row_key"),
    )
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(sort_key.alias("precedence"), fingerprint)
    )
    key_col = unique_column_name(documents, "row_key")
    _, representatives = _group_fingerprints(
        fingerprints, col("precedence"), max_distance
    )
    deduplicated = documents.withColumn(key_col, row_key).dropDuplicates([key_col])
    return deduplicated.join(
        representatives.select(col("least.row_key").alias(key_col)),
        key_col,
        "left_semi",
    ).drop(key_col)


def find_hamming_neighbours(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Pair each ``fingerprint`` with every smaller ``neighbour`` within Hamming distance ``max_distance``.

    The output may contain duplicate pairs. The input is read several times, and its fingerprints must be unique.
    """
    entries = fingerprints.select(
        "fingerprint",
        lit(0).cast("long").alias("bucket"),
        col("fingerprint").alias("rest"),
    )
    probes = entries.withColumn("allowance", lit(max_distance))
    edge_dfs, width = [], _BITS
    while True:
        width //= 2
        entries, probes = _bucket_by_segment(entries, width), _enumerate_hamming_balls(
            probes, width, max_distance
        )
        # Stop splitting once too few bits remain for a bucket to exceed the limit.
        is_oversized = (col("count") > bucket_limit) & lit(
            2**width > bucket_limit and width > 1
        )
        oversized, num_oversized = materialize_with_metric(
            entries.groupBy("bucket").count().filter(is_oversized).select("bucket"),
            count("*"),
        )
        if not num_oversized:
            return functools.reduce(
                DataFrame.union,
                edge_dfs,
                _verify_candidates(probes, entries, max_distance),
            )
        within_limit = (
            lookup_join(df, oversized, ["bucket"], "left_anti")
            for df in (probes, entries)
        )
        edge_dfs.append(_verify_candidates(*within_limit, max_distance))
        probes, entries = (
            materialize(lookup_join(df, oversized, ["bucket"], "left_semi"))
            for df in (probes, entries)
        )


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _segment_bucket_columns(
    segment: Column, flip_mask: Column, width: int
) -> list[Column]:
    """Return the ``bucket`` for the upper (0) or lower (1) half of ``rest`` XOR ``flip_mask``, and the other half."""
    upper = shiftrightunsigned("rest", width)
    lower = col("rest").bitwiseAND((1 << width) - 1)
    selected = when(segment == 0, upper).otherwise(lower)
    remaining = when(segment == 0, lower).otherwise(upper)
    return [
        xxhash64("bucket", segment, selected.bitwiseXOR(flip_mask)).alias("bucket"),
        remaining.alias("rest"),
    ]


def _bucket_by_segment(entries: DataFrame, width: int) -> DataFrame:
    segments = entries.withColumn("segment", explode(lit([0, 1])))
    return segments.select(
        "fingerprint", *_segment_bucket_columns(col("segment"), lit(0), width)
    )


def _enumerate_hamming_balls(
    probes: DataFrame, width: int, max_distance: int
) -> DataFrame:
    flip_masks_sql = ", ".join(
        f"struct({segment} AS segment, {sum(1 << bit for bit in bits)}L AS flipped)"
        for segment in (0, 1)
        for radius in range((max_distance - segment) // 2 + 1)
        for bits in itertools.combinations(range(width), radius)
    )
    num_flipped = bit_count("flipped")
    should_probe = 2 * num_flipped + col("segment") <= col("allowance")
    if 2 * width == _BITS:
        # Only smaller neighbours are needed, so skip buckets with a larger upper segment.
        flipped_fingerprint = col("fingerprint").bitwiseXOR(shiftleft("flipped", width))
        should_probe &= (col("segment") == 1) | (
            flipped_fingerprint <= col("fingerprint")
        )
    expanded_probes = probes.select(
        "*", inline(expr(f"array({flip_masks_sql})"))
    ).filter(should_probe)
    bucket_columns = _segment_bucket_columns(col("segment"), col("flipped"), width)
    return expanded_probes.select(
        "fingerprint",
        *bucket_columns,
        (col("allowance") - num_flipped).alias("allowance"),
    )


def _verify_candidates(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    # Use a sort-merge join: Spark estimates the size of both sides from the source fingerprints, and would otherwise
    # broadcast far more data than it expects.
    index = entries.select("bucket", col("fingerprint").alias("neighbour")).hint(
        "merge"
    )
    candidates = salted_join(probes.select("bucket", "fingerprint"), index, ["bucket"])
    distance = bit_count(col("fingerprint").bitwiseXOR(col("neighbour")))
    return candidates.filter(
        (col("neighbour") < col("fingerprint")) & (distance <= max_distance)
    ).drop("bucket")


def _group_fingerprints(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``group`` of each distinct fingerprint, and each group's minimum ``value`` as ``least``."""
    deduplicated = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(value).alias("least"))
    )
    edges = find_hamming_neighbours(deduplicated, max_distance).select(
        array("fingerprint", "neighbour").alias("nodes")
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    group = coalesce("component", "fingerprint").alias("group")
    members = materialize(
        deduplicated.join(components, "fingerprint", "left").select(
            "fingerprint", "least", group
        )
    )
    return members.drop("least"), members.groupBy("group").agg(
        F.min("least").alias("least")
    )


def _with_group_min(
    fingerprints: DataFrame, value: Column, max_distance: int
) -> DataFrame:
    members, group_minimums = _group_fingerprints(fingerprints, value, max_distance)
    return salted_join(
        fingerprints, salted_join(members, group_minimums, ["group"]), ["fingerprint"]
    )
