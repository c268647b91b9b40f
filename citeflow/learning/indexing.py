"""Suggest subject headings for unindexed citations so that they appear in subject searches.

The model is a table of word-to-heading association rules. A rule's ``gain`` is how much the word raises the heading's
probability over its base rate, with shrinkage for rare words. Training uses count aggregations and inference uses a
join, so the model never has to fit on one machine.
"""

import itertools
import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    pmod,
    size,
    struct,
)

from citeflow.functions import fields
from citeflow.functions.arrays import distinct_values
from citeflow.functions.text import words
from citeflow.operators.grouping import top_per_group
from citeflow.operators.joins import lookup_join, union_all
from citeflow.operators.versions import current_records
from citeflow.scratch import materialize, scratch_path
from citeflow.sinks.publish import publishing
from citeflow.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

NUM_SUGGESTIONS = 5
HOLDOUT_MODULUS = 5

_OUTPUT_COLUMNS = ("pmid", "rank", "heading_id")
_MIN_RULE_CITATIONS = 2
_MAX_DOC_FREQUENCY = 0.5


class Hyperparameters(NamedTuple):
    """Model hyperparameters. The defaults are the best values ``tune_heading_model`` found on a sample corpus.

    ``shrinkage`` is added to a word's document frequency in the gain denominator, and rules below ``min_gain`` are
    dropped. Gains are raised to the power ``sharpness`` before summing, so that one highly predictive word outweighs
    many weakly associated ones.
    """

    shrinkage: int = 3
    min_gain: float = 0.3
    sharpness: int = 6


_PARAM_GRID = [
    Hyperparameters(*values)
    for values in itertools.product((1, 3, 9), (0.1, 0.3), (1, 3, 6))
]


def suggest_headings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on indexed citations and suggest five headings for each unindexed citation.

    Indexed citations whose PMID is divisible by five form the holdout set and also get suggestions. Holdout precision
    is logged alongside a most-frequent-headings baseline and saved in the model's ``evaluation`` table.
    """
    model_dir = model_dir or scratch_path(spark, "heading-model")
    examples = materialize(_build_examples(read_table(spark, data_dir, "citations")))
    is_indexed = size("labels") > 0
    is_train = is_indexed & (col("pmid") % HOLDOUT_MODULUS != 0)
    with publishing(spark, model_dir) as staging_dir:
        _train_model(examples.filter(is_train), staging_dir)
        suggestions = materialize(
            _predict_headings(
                examples.filter(~is_train).drop("labels"), staging_dir
            ).select(*_OUTPUT_COLUMNS)
        )
        _evaluate(suggestions, examples.filter(is_indexed & ~is_train), staging_dir)
    return suggestions


def apply_heading_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Use a saved model to suggest headings for the unindexed citations in a new batch."""
    unindexed = _build_examples(read_table(spark, data_dir, "citations")).filter(
        size("labels") == 0
    )
    return _predict_headings(materialize(unindexed.drop("labels")), model_dir).select(
        *_OUTPUT_COLUMNS
    )


def tune_heading_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``precision`` of each ``Hyperparameters`` candidate on a validation split of the training set."""
    fold = pmod("pmid", lit(HOLDOUT_MODULUS))
    model_dir = scratch_path(spark, "heading-model")
    examples = materialize(
        _build_examples(read_table(spark, data_dir, "citations")).filter(
            (size("labels") > 0) & (fold != 0)
        )
    )
    _train_model(examples.filter(fold != 1), model_dir, min(_PARAM_GRID))
    labeled_predictions = _predict_headings(
        examples.filter(fold == 1).drop("labels"), model_dir, _PARAM_GRID
    ).join(examples, "pmid")
    return labeled_predictions.groupBy(*Hyperparameters._fields).agg(_precision())


def _precision() -> Column:
    return avg(array_contains("labels", col("heading_id")).cast("int")).alias(
        "precision"
    )


def _gain(shrinkage: Column | int) -> Column:
    return (col("with_both") - col("with_word") * col("rate")) / (
        col("with_word") + shrinkage
    )


def _build_examples(citations: DataFrame) -> DataFrame:
    text = concat_ws(" ", fields.TITLE, fields.ABSTRACT_TEXTS, fields.keywords())
    current = current_records(
        citations, text=text, labels=distinct_values(fields.HEADING_IDS)
    )
    return current.select(
        "pmid", array_distinct(words("text")).alias("words"), "labels"
    )


def _train_model(
    examples: DataFrame, model_dir: str, params: Hyperparameters = Hyperparameters()
) -> None:
    num_examples = examples.count()
    labels = examples.select(explode("labels").alias("heading_id"))
    labels.groupBy("heading_id").agg(
        (count("*") / num_examples).alias("rate")
    ).write.parquet(table_path(model_dir, "rates"))

    tokens = examples.select(explode("words").alias("word"), "labels")
    doc_frequencies = tokens.groupBy("word").agg(count("*").alias("with_word"))
    vocabulary = materialize(
        doc_frequencies.filter(
            col("with_word").between(
                _MIN_RULE_CITATIONS, _MAX_DOC_FREQUENCY * num_examples
            )
        )
    )
    cooccurrences = (
        lookup_join(tokens, vocabulary, ["word"])
        .withColumn("heading_id", explode("labels"))
        .groupBy("word", "with_word", "heading_id")
        .agg(count("*").alias("with_both"))
        .filter(col("with_both") >= _MIN_RULE_CITATIONS)
    )
    rules = lookup_join(
        cooccurrences,
        read_table(examples.sparkSession, model_dir, "rates"),
        ["heading_id"],
    )
    rules.filter(_gain(params.shrinkage) >= params.min_gain).write.parquet(
        table_path(model_dir, "rules")
    )


def _get_most_frequent_headings(spark: SparkSession, model_dir: str) -> DataFrame:
    return (
        read_table(spark, model_dir, "rates")
        .orderBy(desc("rate"), "heading_id")
        .limit(NUM_SUGGESTIONS)
    )


def _predict_headings(
    texts: DataFrame,
    model_dir: str,
    param_grid: Sequence[Hyperparameters] = (Hyperparameters(),),
) -> DataFrame:
    """Return the top-ranked headings for each citation and hyperparameter combination."""
    spark = texts.sparkSession
    param_structs = array(
        *(
            struct(
                *(lit(value).alias(name) for name, value in params._asdict().items())
            )
            for params in param_grid
        )
    )
    tokens = texts.select("pmid", explode("words").alias("word"))
    matched_rules = lookup_join(
        tokens, read_table(spark, model_dir, "rules"), ["word"]
    ).select("*", inline(param_structs))
    rule_candidates = matched_rules.withColumn("gain", _gain(col("shrinkage"))).filter(
        col("gain") >= col("min_gain")
    )
    # The most frequent headings are always candidates, which also covers citations with no in-vocabulary words.
    frequent_headings = (
        _get_most_frequent_headings(spark, model_dir)
        .agg(collect_list(struct("heading_id", "rate")))
        .scalar()
    )
    baseline_candidates = texts.withColumn("frequent", frequent_headings).select(
        "pmid", lit(0.0).alias("gain"), inline("frequent")
    )
    score = F.sum(col("gain") ** col("sharpness")) + F.max(
        col("rate") ** col("sharpness")
    )
    grouped_candidates = union_all(
        [rule_candidates, baseline_candidates.select("*", inline(param_structs))]
    ).groupBy("pmid", *Hyperparameters._fields, "heading_id")
    # Round scores so that ties do not depend on floating-point summation order.
    scored = grouped_candidates.agg(F.round(log(score), 9).alias("score"))
    return top_per_group(
        scored,
        ["pmid", *Hyperparameters._fields],
        [desc("score"), "heading_id"],
        NUM_SUGGESTIONS,
    )


def _evaluate(suggestions: DataFrame, holdout: DataFrame, model_dir: str) -> None:
    spark = suggestions.sparkSession
    frequent_headings = (
        _get_most_frequent_headings(spark, model_dir)
        .agg(collect_list("heading_id"))
        .scalar()
    )
    labeled_predictions = suggestions.join(holdout, "pmid").withColumn(
        "frequent", frequent_headings
    )
    labeled_predictions.agg(
        count_if(col("rank") == 1).alias("held_out"),
        _precision(),
        avg(size(array_intersect("labels", "frequent")) / size("frequent")).alias(
            "baseline_precision"
        ),
    ).write.parquet(table_path(model_dir, "evaluation"))
    metrics = read_table(spark, model_dir, "evaluation").first()
    logger.info("on %d held-out citations: precision %s, baseline %s", *metrics)
