"""Cluster citations into research topics based on their titles and abstracts.

Documents are converted to IDF-weighted vectors and clustered by cosine distance, because Euclidean k-means tends to
put nearly all such sparse vectors into one cluster. Feature hashing means there is no vocabulary to store and no
vocabulary size limit to exclude rare words.
"""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    log,
)

from citeflow.functions import fields
from citeflow.functions.text import words
from citeflow.operators.grouping import collect_in_order, top_per_group
from citeflow.operators.joins import lookup_join
from citeflow.operators.versions import current_records
from citeflow.scratch import materialize, materialize_with_metric, scratch_path
from citeflow.sinks.publish import store
from citeflow.sources.tables import create_inline_table, read_table

logger = logging.getLogger(__name__)

# Limits the model size (clusters x features), since every task gets a copy. Larger vocabularies share hash buckets.
_MAX_HASH_FEATURES = 2**18
_HASH_FEATURES_PER_WORD = 2
# K-means has converged when no centroid moves by more than this cosine distance.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 2**31 - 1
_NUM_TOP_WORDS = 10

# Low-weight token added to every document, so that one sharing no words with the others still has a non-zero vector.
_PLACEHOLDER = "*"
_PLACEHOLDER_WEIGHT = 0.001


def topic_clusters(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 20,
    report_path: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each citation that has text to a topic ``cluster``, without using headings or journals.

    The size and most distinctive words of each cluster are logged and written to ``report_path``.
    """
    text = concat_ws(" ", fields.TITLE, fields.ABSTRACT_TEXTS)
    texts = current_records(read_table(spark, data_dir, "citations"), text=text).filter(
        col("text").rlike("[A-Za-z]")
    )
    word_sets = texts.select("pmid", array_distinct(words("text")).alias("words"))
    documents, num_docs = materialize_with_metric(word_sets, count("*"))
    if not num_docs:
        return create_inline_table(spark, [], "pmid bigint, cluster int")
    vectors = _vectorize(documents)
    assignments = materialize(
        _fit_kmeans(vectors, clusters, seed).transform(vectors).drop("features")
    )
    _report_clusters(
        assignments, num_docs, report_path or scratch_path(spark, "topic-report")
    )
    return assignments.select("pmid", "cluster")


def _vectorize(documents: DataFrame) -> DataFrame:
    [vocab_size] = (
        documents.select(explode("words").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()
    )
    num_features = min(
        1 << (_HASH_FEATURES_PER_WORD * vocab_size + 1000).bit_length(),
        _MAX_HASH_FEATURES,
    )
    hashing_tf = HashingTF(
        numFeatures=num_features, binary=True, inputCol="padded", outputCol="presence"
    )
    hashed = hashing_tf.transform(
        documents.withColumn("padded", array_append("words", _PLACEHOLDER))
    )
    # A word that appears in only one document cannot indicate similarity to another.
    idf_weights = np.array(
        IDF(minDocFreq=2, inputCol="presence", outputCol="features")
        .fit(hashed)
        .idf.toArray()
    )
    idf_weights[hashing_tf.indexOf(_PLACEHOLDER)] = _PLACEHOLDER_WEIGHT
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights), inputCol="presence", outputCol="features"
    )
    return scaler.transform(hashed).select("pmid", "words", "features")


def _fit_kmeans(vectors: DataFrame, clusters: int, seed: int) -> KMeansModel:
    # Random initialisation works better here because the default relies on Euclidean k-means. Identical vectors are
    # merged into one weighted point, so that a heavily duplicated document is not sampled repeatedly.
    kmeans = KMeans(
        k=clusters,
        distanceMeasure="cosine",
        initMode="random",
        tol=_TOLERANCE,
        seed=seed,
    )
    kmeans.setParams(
        maxIter=_MAX_ITERATIONS, weightCol="count", predictionCol="cluster"
    )
    return kmeans.fit(vectors.groupBy("features").count())


def _report_clusters(assignments: DataFrame, num_docs: int, path: str) -> None:
    cluster_sizes = assignments.groupBy("cluster").agg(count("*").alias("citations"))
    word_counts = (
        assignments.select("cluster", explode("words").alias("word"))
        .groupBy("word", "cluster")
        .count()
    )
    doc_freqs = word_counts.groupBy("word").agg(
        (F.sum("count") / num_docs).alias("share")
    )
    score = (col("count") / col("citations") - col("share")) * -log("share")
    word_stats = lookup_join(
        word_counts.join(doc_freqs, "word"), cluster_sizes, ["cluster"]
    )
    top_words = top_per_group(
        word_stats, ["cluster"], [score.desc(), "word"], _NUM_TOP_WORDS
    )
    report = store(
        top_words.groupBy("cluster", "citations").agg(
            collect_in_order("word", "rank").alias("words")
        ),
        path,
    )
    for row in sorted(report.collect()):
        logger.info(
            "cluster %d, %d citations: %s",
            row.cluster,
            row.citations,
            " ".join(row.words),
        )
