"""Toxicity classifier with counterfactual logit pairing to reduce identity-term bias (Garg et al., 2019).

The model is a logistic regression over unigrams, word stems and bigrams. Each labelled sentence containing an identity
term is paired with counterfactuals that substitute another group, and training penalises differences between their
logits. This discourages the model from treating a mention of a group as evidence of toxicity.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, log, lower, split

from citeflow.llm.batches import to_list_array, splitmix64_mix, sliced_udf, iter_slices
from citeflow.llm.columns import to_valid_utf8
from citeflow.llm.sampling import SampleLimit, sample_labelled_documents
from citeflow.llm.words import TokenizedTexts
from citeflow.scratch import materialize

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=20_000, characters=64_000_000)
COUNTERFACTUAL_WEIGHT = 2.0
MAX_FEATURES = 20_000

# Terms within a group are interchangeable when generating counterfactuals.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman"),
    ("men", "women"),
    ("boy", "girl"),
    ("boys", "girls"),
    ("male", "female", "nonbinary", "transgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_SWAPS_PER_SENTENCE = 3
_SENTENCE_BREAK_PATTERN = r"[.!?]\s+|\n"
# A candidate feature must pass a G-test for association with the toxic class (p < ~0.0001) and be at least
# _MIN_LIFT times as frequent in toxic texts as in clean ones.
_MIN_G_STATISTIC = 15
_MIN_LIFT = 3
# Repeated occurrences within a text add evidence, but each text's weight is capped at this value.
_MAX_TEXT_WEIGHT = 3
_L2_PENALTY = 0.1
_L1_PENALTY = 0.5
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 5_000
_PREFILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_features: int = MAX_FEATURES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on a sample, capped by ``limit``, of documents labelled 0 or 1. Other labels are ignored.

    The model has at most ``max_features`` features. With only one class present, it is intercept-only and scores every
    text towards that class. With no labels, it predicts every text as non-toxic.
    """
    valid_labels = labels.select(
        id_col, col(label_col).try_cast("int").alias(label_col)
    ).filter(col(label_col).isin(0, 1))
    sample = materialize(
        sample_labelled_documents(
            documents, valid_labels, limit, id_col, text_col, label_col
        )
    )
    features = _select_features(sample, max_features)
    vectors = sample.select(
        "label",
        _feature_difference_vector(col("text"), lit(""), features).alias("vector"),
    ).toArrow()
    pairs = build_counterfactual_pairs(sample, identity_terms)
    pair_diffs = pairs.select(
        "share",
        _feature_difference_vector(col("sentence"), col("swapped"), features).alias(
            "vector"
        ),
    ).toArrow()
    penalties = counterfactual_weight * pair_diffs["share"].to_numpy()
    solution = _minimise_loss(
        _SparseMatrix(vectors["vector"]),
        vectors["label"].to_numpy(),
        _SparseMatrix(pair_diffs["vector"]),
        penalties,
        len(features),
    )
    return ToxicityModel(features, *solution)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level toxicity ``score`` in [0, 1] and a ``predicted`` label (1 if score >= 0.5, else 0).

    Null and empty texts get the intercept-only score, which is the model's minimum. No shuffle is required.
    """

    def score_texts(texts: pa.Array) -> np.ndarray:
        rows, columns, values = _build_feature_matrix(texts, model.features)
        return _sigmoid(
            model.intercept
            + np.bincount(rows, model.weights[columns] * values, len(texts))
        )

    score = sliced_udf(score_texts, "double")(to_valid_utf8(text_col))
    return documents.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def build_counterfactual_pairs(
    texts: DataFrame, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each lower-cased ``sentence`` of ``text`` that contains identity terms with its ``swapped`` variants.

    ``share`` is the pair's weight: the sentence's occurrence count, split evenly across its variants.
    """
    substitutes = {
        term: [*group[index + 1 :], *group[:index]]
        for group in identity_terms
        for index, term in enumerate(group)
    }
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes)) or '(?!)'})\b"

    def swap_terms(sentences: pa.Array) -> list[list[str]]:
        def make_variant(sentence: str, i: int) -> str:
            return re.sub(
                term_pattern,
                lambda match: substitutes[match[0]][i % len(substitutes[match[0]])],
                sentence,
            )

        return [
            [make_variant(sentence, i) for i in range(_SWAPS_PER_SENTENCE)]
            for sentence in sentences.to_pylist()
        ]

    sentences = texts.select(
        explode(split(lower("text"), _SENTENCE_BREAK_PATTERN)).alias("sentence")
    )
    sentence_counts = (
        sentences.filter(col("sentence").rlike(f"(?U){term_pattern}"))
        .groupBy("sentence")
        .count()
    )
    variants = explode(sliced_udf(swap_terms, "array<string>")("sentence")).alias(
        "swapped"
    )
    return sentence_counts.select(
        "sentence", variants, (col("count") / _SWAPS_PER_SENTENCE).alias("share")
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every feature occurrence."""
    words = TokenizedTexts(texts.to_pylist())
    # Include the trailing space to distinguish a whole word from a stem with the same letters.
    word_hashes = words.hashes(words.starts, words.ends + 1)
    bigram_starts = np.flatnonzero(np.diff(words.owners) == 0)
    text_ids = [words.owners, words.owners[bigram_starts]]
    hashes = [
        word_hashes,
        splitmix64_mix(word_hashes[bigram_starts].view(np.uint64)).view(np.int64)
        ^ word_hashes[bigram_starts + 1],
    ]
    for length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(words.ends - words.starts >= length)
        text_ids.append(words.owners[long_enough])
        hashes.append(
            words.hashes(words.starts[long_enough], words.starts[long_enough] + length)
        )
    return np.concatenate(text_ids), np.concatenate(hashes)


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the matrix of ``log1p`` feature counts in COO format: rows, columns and values."""
    text_ids, hashes = _extract_features(texts)
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[features & (_PREFILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_PREFILTER_SIZE - 1)])
    columns = np.searchsorted(features[:-1], hashes[candidates])
    is_known = features[columns] == hashes[candidates]
    coords, counts = np.unique(
        text_ids[candidates][is_known] << 32 | columns[is_known], return_counts=True
    )
    return coords >> 32, coords & 0xFFFFFFFF, np.log1p(counts)


def _feature_difference_vector(
    text: Column, other_text: Column, features: np.ndarray
) -> Column:
    """Return the features of ``text`` minus those of ``other_text`` as a sparse vector."""

    def subtract_features(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        (rows, columns, values), (other_rows, other_columns, other_values) = (
            _build_feature_matrix(side, features) for side in (texts, other_texts)
        )
        coords, inverse = np.unique(
            np.append(rows << 32 | columns, other_rows << 32 | other_columns),
            return_inverse=True,
        )
        diffs = np.bincount(inverse, np.append(values, -other_values)).astype(
            np.float32
        )
        coords = coords[diffs != 0]
        diffs = diffs[diffs != 0]
        entries = pa.StructArray.from_arrays(
            [(coords & 0xFFFFFFFF).astype(np.int32), diffs], ["column", "value"]
        )
        return to_list_array(entries, np.bincount(coords >> 32, minlength=len(texts)))

    return sliced_udf(subtract_features, "array<struct<column:int,value:float>>")(
        text, other_text
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            text_ids, hashes = _extract_features(chunk["text"])
            _, first_indices, term_counts = np.unique(
                hashes + text_ids, return_index=True, return_counts=True
            )
            features, inverse = np.unique(hashes[first_indices], return_inverse=True)
            weights, labels = (
                np.minimum(np.log2(1 + term_counts), _MAX_TEXT_WEIGHT),
                chunk["label"].to_numpy()[text_ids[first_indices]],
            )
            counts = (
                np.bincount(inverse, weights * (labels == label)).astype(np.float64)
                for label in (1, 0)
            )
            yield pa.record_batch([features, *counts], ["feature", "toxic", "clean"])

    class_sizes = dict(sample.groupBy("label").count().collect())
    if len(class_sizes) < 2:
        return np.zeros(0, np.int64)
    partial_counts = sample.mapInArrow(
        count_features, "feature long, toxic double, clean double"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")

    def g_test_term(observed: Column, class_size: int) -> Column:
        expected = (toxic + clean) * class_size / sum(class_sizes.values())
        return coalesce(2 * observed * log(observed / expected), lit(0))

    g_statistic = g_test_term(toxic, class_sizes[1]) + g_test_term(
        clean, class_sizes[0]
    )
    candidates = counts.filter(
        (g_statistic >= _MIN_G_STATISTIC)
        & (toxic / class_sizes[1] >= _MIN_LIFT * clean / class_sizes[0])
    )
    return np.sort(
        candidates.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


class _SparseMatrix:
    """Sparse matrix in COO format, with one row per input vector."""

    def __init__(self, vectors: pa.ChunkedArray):
        lists = vectors.combine_chunks()
        self.count = len(lists)
        self.rows = lists.value_parent_indices().to_numpy()
        self.columns, self.values = (
            field.to_numpy() for field in lists.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.count)

    def transposed_times(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], num_columns
        )

    def curvature(
        self, row_weights: np.ndarray, num_columns: int, constant: int = 0
    ) -> np.ndarray:
        """Return a diagonal upper bound on the weighted Gram matrix, assuming an intercept column of ``constant``."""
        row_norms = np.bincount(self.rows, np.abs(self.values), self.count) + constant
        return np.bincount(
            self.columns,
            np.abs(self.values) * (row_weights * row_norms)[self.rows],
            num_columns,
        )


def _minimise_loss(
    feature_matrix: _SparseMatrix,
    labels: np.ndarray,
    pair_diffs: _SparseMatrix,
    penalties: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and intercept minimising log loss + squared counterfactual logit gaps + elastic net.

    Weights are constrained to be non-negative, so benign padding cannot mask abuse. A clean pseudo-observation with no
    features keeps the intercept finite. The solver is accelerated projected gradient descent with adaptive restarts.
    """
    hessian_bound = np.full(feature_matrix.count, 0.25)
    curvature = (
        feature_matrix.curvature(hessian_bound, num_features, constant=1)
        + pair_diffs.curvature(2 * penalties, num_features)
        + _L2_PENALTY
    )
    step_sizes = 1 / np.append(
        curvature,
        (feature_matrix.values.sum() + feature_matrix.count + 1) / 4 + _L2_PENALTY,
    )
    lower_bounds = np.append(np.zeros(num_features), -np.inf)

    def gradient(params: np.ndarray) -> np.ndarray:
        weights, intercept = params[:-1], params[-1]
        errors = _sigmoid(feature_matrix.times(weights) + intercept) - labels
        pair_grad = 2 * penalties * pair_diffs.times(weights)
        weight_grad = feature_matrix.transposed_times(
            errors, num_features
        ) + pair_diffs.transposed_times(pair_grad, num_features)
        return (
            np.append(weight_grad + _L1_PENALTY, errors.sum() + _sigmoid(intercept))
            + _L2_PENALTY * params
        )

    params, lookahead, momentum_steps = (
        np.zeros(num_features + 1),
        np.zeros(num_features + 1),
        0,
    )
    for _ in range(_MAX_ITERATIONS):
        previous, params = params, np.maximum(
            lookahead - step_sizes * gradient(lookahead), lower_bounds
        )
        if np.abs((lookahead - params) / step_sizes).max() < _TOLERANCE * np.sqrt(
            feature_matrix.count + 1
        ):
            break
        momentum_steps = (
            0
            if (lookahead - params) / step_sizes @ (params - previous) > 0
            else momentum_steps + 1
        )
        lookahead = params + momentum_steps / (momentum_steps + 3) * (params - previous)
    return params[:-1], float(params[-1])
