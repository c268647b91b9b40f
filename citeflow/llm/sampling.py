"""Size-limited stratified sampling of labelled texts for training classifiers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    length,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from citeflow.llm.columns import to_valid_utf8
from citeflow.operators.joins import lookup_join
from citeflow.operators.partitioning import repartition_for_compute
from citeflow.scratch import materialize, materialize_with_metric

_SAMPLING_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class SampleLimit:
    """The maximum number of rows and characters in a training sample. Both are split evenly across labels.

    Texts are never truncated, so a label's last text may exceed its character quota.
    """

    rows: int
    characters: int


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimit,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return a reproducible random sample of distinct (``text``, ``label``) pairs, or all if they fit the limits.

    Ids are sampled from ``labels`` alone, so only the sampled texts are shuffled. Null ids, null labels and empty
    texts are excluded.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).alias("label")
    ).dropna()
    label_counts, num_labels = materialize_with_metric(
        valid_labels.groupBy("label").count(), count("*")
    )
    row_quota, char_quota = (
        limit // max(num_labels, 1) for limit in (limits.rows, limits.characters)
    )

    # Downsample to about twice the quota first, so the window partitions below stay small even for skewed labels.
    id_hash = pmod(xxhash64("id"), lit(_SAMPLING_HASH_RANGE))
    candidates = (
        lookup_join(valid_labels, label_counts, ["label"])
        .filter(id_hash / _SAMPLING_HASH_RANGE * col("count") < 2 * row_quota)
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(id_hash, "id"))
    sampled_ids = (
        candidates.withColumn("place", rank)
        .filter(col("place") <= row_quota)
        .drop("count")
    )

    texts = documents.select(
        col(id_col).alias("id"), to_valid_utf8(text_col).alias("text")
    ).join(broadcast(sampled_ids), "id")
    distinct_texts = materialize(
        texts.filter(col("text") != "")
        .groupBy("label", "text")
        .agg(F.min("place").alias("place"))
    )
    keyed = distinct_texts.withColumn("key", xxhash64("label", "text"))
    lengths = keyed.select("label", "place", "key", length("text").alias("length"))
    preceding_chars = F.sum("length").over(
        Window.partitionBy("label").orderBy("place", "key")
    ) - col("length")
    sampled_keys = (
        lengths.withColumn("before", preceding_chars)
        .filter(col("before") < char_quota)
        .select("key")
    )
    return repartition_for_compute(
        keyed.join(broadcast(sampled_keys), "key", "left_semi"), "key"
    ).select("text", "label")
