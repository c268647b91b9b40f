"""License notice detection with a paragraph classifier, using only DataFrame operations.

A multinomial logistic regression over word unigrams and bigrams is trained on augmented notices, with ordinary
paragraphs as the ``unknown`` class. A validation set is used to calibrate the probabilities and the threshold below
which the prediction is ``unknown``. A predicted license family is confirmed if the paragraph also contains most of the
bigrams of one of that family's notices.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    exists,
    exp,
    explode,
    from_json,
    inline,
    lit,
    log,
    lower,
    percentile,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from citeflow.llm.columns import join_lookup, content_hash, to_valid_utf8
from citeflow.llm.license_notices import HARD_NEGATIVES, NOTICES, NOTICE_PREFIXES
from citeflow.operators.joins import lookup_join
from citeflow.scratch import materialize

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 2_000
MIN_TEMPLATE_SHARE = 0.6

_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?][ \r]\n)|[ \t\r]*+\n)"
# Numbers are not tokens, because a license's version does not affect its family.
_WORD_PATTERN = r"\p{L}[\p{L}\p{N}]*+"
_NUM_AUGMENTATIONS = 40
_WORD_DROPOUT_PERCENT = 8
_NUM_FOLDS = 5
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_FALSE_POSITIVE_RATE = 0.01
_FINDINGS_SCHEMA = "array<struct<paragraph:int,family:string,probability:double,template_share:double,confirmed:boolean>>"


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier whose size depends only on the notices.

    Intercepts and weights are in the order of ``classes``, which starts with ``unknown``.
    """

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    notices: Mapping[str, Sequence[str]]
    temperature: float = 1.0
    min_probability: float = 0.5


def fit_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    text_col: str = "text",
) -> LicenseModel:
    """Train and calibrate a classifier on each family's ``notices`` and paragraphs sampled from the documents.

    Up to ``background_paragraphs`` paragraphs are sampled and labelled ``unknown``, excluding any that resemble a
    notice. If there are no documents, the model is still trained on the notices.
    """
    spark = documents.sparkSession
    templates = _build_templates(spark, notices)
    seed_examples = templates.select("family", "words").union(
        _build_templates(spark, {UNKNOWN: HARD_NEGATIVES}).select("family", "words")
    )
    background = _sample_background(
        documents, text_col, templates, background_paragraphs
    )
    labelled = _augment_examples(seed_examples).union(background)
    classes = [UNKNOWN, *sorted(notices)]
    examples = materialize(
        labelled.select(
            "example",
            (array_position(lit(classes), col("family")) - 1).alias("label"),
            _ngrams(col("words")).alias("ngrams"),
        )
        .repartition(1)
        .sortWithinPartitions("example")
    )

    vocabulary = _build_vocabulary(seed_examples)
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    is_validation = pmod("example", lit(_NUM_FOLDS)) == 0
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-3
    )
    lr_model = regression.fit(vectorizer.transform(examples.filter(~is_validation)))
    weights = dict(zip(vocabulary, lr_model.coefficientMatrix.toArray().T.tolist()))
    model = LicenseModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, notices
    )
    return _calibrate(model, examples.filter(is_validation))


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_template_share: float = MIN_TEMPLATE_SHARE,
    text_col: str = "text",
) -> DataFrame:
    """Classify every paragraph of each document's full text and add the following columns.

    * ``findings``: the paragraphs not classified as ``unknown``, each with its zero-based index, ``family``, calibrated
      ``probability``, ``template_share`` (the fraction of the closest notice's bigrams it contains) and ``confirmed``.
    * ``licenses``: the confirmed families in alphabetical order.
    * ``license``: the most probable confirmed family, with ties broken alphabetically, or ``unknown`` if there is none
      (including for null or empty text).

    A paragraph ends at an empty line, or at a line break that follows the end of a sentence.
    """
    text = to_valid_utf8(text_col)
    paragraphs = _split_paragraphs(documents, text)
    # Every feature contains a vocabulary unigram. Paragraphs without one can be skipped, since their logits would be
    # just the intercepts, which predict unknown.
    has_features = exists(
        "words",
        lambda word: word.isin([ngram for ngram in model.weights if " " not in ngram]),
    )
    candidates = paragraphs.select(
        "key",
        "paragraph",
        explode(when(has_features, _ngrams(col("words")))).alias("ngram"),
    )
    scored = _with_logits(candidates, ["key", "paragraph"], model)
    calibrated = scored.withColumn(
        "chances", _softmax(col("logits"), lit(model.temperature))
    )
    max_prob = array_max("chances")
    family = element_at(
        lit(model.classes), array_position("chances", max_prob).cast("int")
    )
    predictions = calibrated.select(
        "key",
        "paragraph",
        "ngrams",
        family.alias("family"),
        max_prob.alias("probability"),
    )

    templates = _build_templates(documents.sparkSession, model.notices).select(
        "family", "pairs"
    )
    joined = lookup_join(
        predictions.filter(col("probability") >= model.min_probability),
        templates,
        ["family"],
    )
    best_matches = joined.groupBy("key", "paragraph", "family", "probability").agg(
        F.max(size(array_intersect("pairs", "ngrams")) / size("pairs")).alias(
            "template_share"
        )
    )
    is_confirmed = (col("template_share") >= min_template_share).alias("confirmed")
    finding = struct(
        "paragraph", "family", "probability", "template_share", is_confirmed
    )
    findings_by_text = materialize(
        best_matches.groupBy("key").agg(
            sort_array(collect_list(finding)).alias("findings")
        )
    )

    enriched, lookup_col = join_lookup(documents, content_hash(text), findings_by_text)
    findings = coalesce(col(lookup_col)["findings"], array().cast(_FINDINGS_SCHEMA))
    confirmed = F.filter(findings, lambda x: x["confirmed"])
    top_finding = array_min(
        transform(
            confirmed, lambda x: struct(-x["probability"], x["family"].alias("family"))
        )
    )
    output_columns = {
        "license": coalesce(top_finding["family"], lit(UNKNOWN)),
        "licenses": sort_array(array_distinct(confirmed["family"])),
        "findings": findings,
    }
    return enriched.withColumns(output_columns).drop(lookup_col)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>"))
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(_WORD_PATTERN), 0
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        array_compact(
            zip_with(
                words, next_words, lambda left, right: concat(left, lit(" "), right)
            )
        )
    )


def _ngrams(words: Column) -> Column:
    return concat(array_distinct(words), _bigrams(words))


def _is_informative(ngram: Column) -> Column:
    """Return whether an n-gram contains at least one word that is not a stop word."""
    stop_words = "|".join(
        word
        for word in StopWordsRemover.loadDefaultStopWords("english")
        if word.isalpha()
    )
    return ~ngram.rlike(rf"\A(?:(?:{stop_words})(?: |\z))+\z")


def _split_paragraphs(documents: DataFrame, text: Column) -> DataFrame:
    texts = documents.select(content_hash(text).alias("key"), text.alias("text"))
    paragraphs = texts.select(
        "key",
        posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
            "paragraph", "content"
        ),
    )
    return paragraphs.select(
        "key", "paragraph", _tokenize(col("content")).alias("words")
    )


def _build_templates(
    spark: SparkSession, notices: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        {"family": family, "notice": notice}
        for family, texts in notices.items()
        for notice in texts
    ]
    tokenized = _create_literal_df(spark, rows, "family:string,notice:string").select(
        "family", _tokenize(col("notice")).alias("words")
    )
    return tokenized.withColumn(
        "pairs", F.filter(_bigrams(col("words")), _is_informative)
    ).filter(size("pairs") > 0)


def _build_vocabulary(examples: DataFrame) -> list[str]:
    ngrams = examples.select(explode(_ngrams(col("words"))).alias("ngram")).filter(
        _is_informative(col("ngram"))
    )
    return sorted({ngram for (ngram,) in ngrams.collect()})


def _augment_examples(examples: DataFrame) -> DataFrame:
    """Generate variants of each example by varying the "licensed under" prefix and applying random word dropout."""
    variants = examples.withColumn(
        "variant", explode(sequence(lit(1), lit(_NUM_AUGMENTATIONS)))
    )
    seeded = variants.withColumn("example", xxhash64("words", "variant"))
    prefix = lit([*NOTICE_PREFIXES, "Licensed under"])[
        col("variant") % (len(NOTICE_PREFIXES) + 1)
    ]
    words = _tokenize(
        regexp_replace(array_join("words", " "), lit("^licensed under"), prefix)
    )
    sampled_words = F.filter(
        words,
        lambda _, i: pmod(xxhash64("example", i), lit(100)) >= _WORD_DROPOUT_PERCENT,
    )
    return seeded.select("example", "family", sampled_words.alias("words"))


def _sample_background(
    documents: DataFrame, text_col: str, templates: DataFrame, limit: int
) -> DataFrame:
    """Sample one paragraph from each of up to ``limit`` random texts, excluding paragraphs that resemble a notice."""
    texts = documents.select(
        xxhash64(to_valid_utf8(text_col)).alias("example"),
        to_valid_utf8(text_col).alias("text"),
    )
    max_hash = (
        texts.select("example")
        .distinct()
        .orderBy("example")
        .limit(limit)
        .agg(F.max("example"))
        .first()[0]
    )
    sampled_texts = texts.filter(col("example") <= max_hash).withColumn(
        "parts", split("text", _PARAGRAPH_BREAK_PATTERN)
    )
    paragraph = col("parts")[pmod("example", size("parts"))]
    sample = materialize(
        sampled_texts.select(
            "example", _tokenize(paragraph).alias("words")
        ).dropDuplicates(["example"])
    )
    template_bigrams = templates.select(
        xxhash64("words").alias("template"),
        size("pairs").alias("size"),
        explode("pairs"),
    )
    matches = lookup_join(
        sample.select("example", explode(_bigrams(col("words")))),
        template_bigrams,
        ["col"],
    )
    likely_notices = (
        matches.groupBy("example", "template", "size")
        .count()
        .filter(2 * col("count") >= col("size"))
    )
    return sample.join(likely_notices, "example", "left_anti").select(
        "example", lit(UNKNOWN).alias("family"), "words"
    )


def _with_logits(
    occurrences: DataFrame, keys: list[str], model: LicenseModel
) -> DataFrame:
    """Group ``ngram`` rows by ``keys`` and return each group's distinct in-vocabulary ``ngrams`` and its ``logits``."""
    rows = [
        {"ngram": ngram, "weights": weights} for ngram, weights in model.weights.items()
    ]
    weights = _create_literal_df(
        occurrences.sparkSession, rows, "ngram:string,weights:array<double>"
    )
    features = sort_array(collect_set(struct("ngram", "weights"))).alias("features")
    grouped = lookup_join(occurrences, weights, ["ngram"]).groupBy(*keys).agg(features)
    logits = aggregate(
        "features.weights",
        lit(model.intercepts).cast("array<double>"),
        lambda acc, ngram_weights: zip_with(
            acc, ngram_weights, lambda total, weight: total + weight
        ),
    )
    return grouped.select(
        *keys, col("features.ngram").alias("ngrams"), logits.alias("logits")
    )


def _softmax(logits: Column, temperature: Column) -> Column:
    def to_probability(logit: Column) -> Column:
        return 1 / aggregate(
            logits, lit(0.0), lambda acc, x: acc + exp((x - logit) / temperature)
        )

    return transform(logits, to_probability)


def _calibrate(model: LicenseModel, validation_set: DataFrame) -> LicenseModel:
    """Select the temperature with the lowest log loss, and a threshold that limits false positives on ``unknown``."""
    scored = _with_logits(
        validation_set.withColumn("ngram", explode("ngrams")),
        ["example", "label"],
        model,
    )
    temperature_grid = scored.withColumn(
        "temperature", explode(lit(list(_TEMPERATURES)))
    )
    predictions = temperature_grid.withColumn(
        "chances", _softmax(col("logits"), col("temperature"))
    )
    false_positive_score = when(
        col("label") == 0, array_max(F.slice("chances", 2, len(model.classes)))
    )
    metrics = predictions.groupBy("temperature").agg(
        avg(-log(col("chances")[col("label")])).alias("loss"),
        percentile(false_positive_score, 1 - _FALSE_POSITIVE_RATE).alias("level"),
    )
    best = metrics.orderBy("loss", "temperature").first()
    return replace(
        model,
        temperature=best.temperature,
        min_probability=max(model.min_probability, best.level or 0),
    )
