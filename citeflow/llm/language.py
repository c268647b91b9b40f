"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any language's training data is scored by its log frequency in each language. An unseen word is scored
by the mean over its known 4-grams, backing off to 3-grams and so on down to single letters. Each text is assigned the
language with the highest mean word score (Jauhiainen, Lindén and Jauhiainen, 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile, when, xxhash64

from citeflow.llm.batches import expand_ranges, sliced_udf, iter_slices
from citeflow.llm.columns import to_valid_utf8, with_struct_fields
from citeflow.llm.sampling import SampleLimit, sample_labelled_documents
from citeflow.llm.words import TokenizedTexts
from citeflow.scratch import materialize

UNDETERMINED = "und"
TRAINING_SAMPLE_LIMIT = SampleLimit(rows=8_000, characters=8_000_000)

_WHOLE_WORD = 0
_BACKOFF_ORDER = (_WHOLE_WORD, 4, 3, 2, 1)
_LETTERS_AND_MARKS = "LM"
# Pseudocount for a feature unseen in a language, normalised by the total of the language with the most text.
_UNSEEN_COUNT = 0.1
# A text needs at least half the 25th-percentile vocabulary coverage of its language's training texts.
_USUAL_QUANTILE, _NEEDED_PART = 0.25, 0.5

# Parallel arrays: sorted feature hashes, language indices, and log frequency ratios relative to an unseen feature.
_FrequencyTable = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the ``words`` seen in multiple training texts, and the minimum coverage for each language."""

    words: np.ndarray
    least_shares: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages in alphabetical order, and a frequency table for words and for each n-gram length."""

    languages: list[str]
    tables: dict[int, _FrequencyTable]
    vocabulary: Vocabulary | None = None


def fit_languages(
    documents: DataFrame,
    sample_limit: SampleLimit = TRAINING_SAMPLE_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    reject_unfamiliar: bool = False,
) -> LanguageModel:
    """Fit a model on word and n-gram counts from sampled labelled documents. ``sample_limit`` also bounds model size.

    Rows with no id, label or words are ignored. If no rows remain, the model has no languages. With
    ``reject_unfamiliar``, the model also includes a ``Vocabulary`` for detecting texts in unknown languages.
    """
    labels = documents.select(id_col, col(label_col).cast("string"))
    sample = sample_labelled_documents(
        documents, labels, sample_limit, id_col, text_col, label_col
    )
    partial_counts = sample.mapInArrow(
        _count_features, "label string, length long, feature long, count double"
    )
    counts = (
        partial_counts.groupBy("label", "length", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["label"].unique().sort()
    tables = {
        length: _build_frequency_table(
            counts.filter(pc.field("length") == length), languages
        )
        for length in _BACKOFF_ORDER
    }
    names = languages.to_pylist()
    return LanguageModel(
        names,
        tables,
        _build_vocabulary(sample, names) if reject_unfamiliar and names else None,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based on the full text. Does not shuffle.

    The result is ``und`` with score 0 if the text is null, empty or has no letters, or if the model has no languages.
    Ties are broken alphabetically; a text in an unseen script ties across all languages and scores 0. If the model has
    a vocabulary, a text also scores 0 when its coverage is significantly below the predicted language's minimum.
    """
    languages = model.languages
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batch(column: pa.Array) -> list[tuple[str, float]]:
        texts = column.to_pylist()
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        words = TokenizedTexts(texts, _LETTERS_AND_MARKS)
        language_ids, scores = _predict_languages(
            words, broadcast_model.value.tables, len(languages)
        )
        if vocabulary := broadcast_model.value.vocabulary:
            scores = np.where(
                _has_vocabulary_coverage(words, vocabulary, language_ids), scores, 0.0
            ).tolist()
        return [
            (
                (languages[language_id], score)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, language_id, score in zip(texts, language_ids, scores)
        ]

    prediction = sliced_udf(predict_batch, "lang_pred string, score double")(
        to_valid_utf8(text_col)
    )
    return with_struct_fields(documents, prediction, "lang_pred", "score")


def _extract_features(
    words: TokenizedTexts, word_indices: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word (as a position in ``word_indices``) and hash of each feature of the given length."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    if length == _WHOLE_WORD:
        return np.arange(len(word_indices)), words.hashes(starts, ends)
    # N-grams include the spaces around a word, except for unigrams, where a space carries no information.
    padding = int(length > 1)
    source_indices, positions = expand_ranges(
        starts - padding, np.maximum(ends - starts + 2 * padding - length + 1, 0)
    )
    return source_indices, words.hashes(positions, positions + length)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            for row_slice in iter_slices(texts):
                yield from _count_slice_features(
                    TokenizedTexts(texts[row_slice].to_pylist(), _LETTERS_AND_MARKS),
                    label,
                )


def _count_slice_features(
    words: TokenizedTexts, label: pa.Scalar
) -> Iterator[pa.RecordBatch]:
    unique_indices, word_ids = words.distinct()
    frequencies = np.bincount(word_ids)
    for length in _BACKOFF_ORDER:
        source_indices, hashes = _extract_features(words, unique_indices, length)
        features, feature_ids = np.unique(hashes, return_inverse=True)
        counts = np.bincount(feature_ids, frequencies[source_indices]).astype(
            np.float64
        )
        columns = [
            pa.repeat(label, len(features)),
            np.full(len(features), length),
            features,
            counts,
        ]
        yield pa.record_batch(columns, ["label", "length", "feature", "count"])


def _build_frequency_table(counts: pa.Table, languages: pa.Array) -> _FrequencyTable:
    counts = counts.sort_by([("feature", "ascending"), ("label", "ascending")])
    language_ids = pc.index_in(counts["label"], languages).to_numpy()
    count = counts["count"].to_numpy()
    totals = np.bincount(language_ids, count)
    unseen_freq = _UNSEEN_COUNT / totals.max(initial=1)
    return (
        counts["feature"].to_numpy(),
        language_ids,
        np.log(count / totals[language_ids] / unseen_freq).astype(np.float32),
    )


def _build_vocabulary(sample: DataFrame, languages: list[str]) -> Vocabulary:
    """Build a vocabulary of words that occur in at least two distinct texts.

    This prevents a text or its duplicates from inflating its own coverage.
    """
    texts = sample.select("label", "text", xxhash64("text").alias("key"))
    words = texts.mapInArrow(_extract_words, "label string, key long, word long")
    word_counts = materialize(words.groupBy("label", "key", "word").count())
    vocab_words = (
        word_counts.groupBy("word")
        .agg((F.min("key") < F.max("key")).alias("is_familiar"))
        .filter("is_familiar")
    )
    coverage = F.sum(when(col("is_familiar"), col("count")).otherwise(0)) / F.sum(
        "count"
    )
    text_coverage = (
        word_counts.join(vocab_words, "word", "left")
        .groupBy("label", "key")
        .agg(coverage.alias("share"))
    )
    coverage_quantiles = dict(
        text_coverage.groupBy("label")
        .agg(percentile("share", _USUAL_QUANTILE))
        .collect()
    )
    hashes = np.sort(vocab_words.toArrow()["word"].to_numpy())
    return Vocabulary(
        hashes,
        _NEEDED_PART
        * np.array([coverage_quantiles[language] for language in languages]),
    )


def _extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = TokenizedTexts(chunk["text"].to_pylist(), _LETTERS_AND_MARKS)
        word_rows = chunk.select(["label", "key"]).take(words.owners)
        yield word_rows.append_column(
            "word", pa.array(words.hashes(words.starts, words.ends))
        )


def _has_vocabulary_coverage(
    words: TokenizedTexts, vocabulary: Vocabulary, language_ids: list[int]
) -> np.ndarray:
    """Return whether each text meets its language's minimum vocabulary coverage, allowing two standard errors."""
    hashes = words.hashes(words.starts, words.ends)
    word_counts = np.maximum(words.counts, 1)
    in_vocabulary = np.searchsorted(
        vocabulary.words, hashes, "right"
    ) - np.searchsorted(vocabulary.words, hashes)
    coverage = np.bincount(words.owners, in_vocabulary, len(word_counts)) / word_counts
    return coverage + 1 / np.sqrt(word_counts) >= vocabulary.least_shares[language_ids]


def _score_words(
    words: TokenizedTexts,
    word_indices: np.ndarray,
    tables: dict[int, _FrequencyTable],
    language_count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language scores for the selected words and a mask of those with at least one known feature."""
    scores = np.zeros((language_count, len(word_indices)))
    is_scored = np.zeros(len(word_indices), bool)
    for length in _BACKOFF_ORDER:
        features, language_ids, log_ratios = tables[length]
        pending = np.flatnonzero(~is_scored)
        source_indices, hashes = _extract_features(words, word_indices[pending], length)
        entry_starts = np.searchsorted(features, hashes)
        entry_counts = np.searchsorted(features, hashes, "right") - entry_starts
        hit_counts = np.bincount(
            source_indices[entry_counts > 0], minlength=len(pending)
        )
        matches, entries = expand_ranges(entry_starts, entry_counts)
        np.add.at(
            scores,
            (language_ids[entries], pending[source_indices[matches]]),
            log_ratios[entries] / hit_counts[source_indices[matches]],
        )
        is_scored[pending] = hit_counts > 0
    return scores, is_scored


def _predict_languages(
    words: TokenizedTexts, tables: dict[int, _FrequencyTable], language_count: int
) -> tuple[list[int], list[float]]:
    """Return each text's most likely language index and confidence (probability times the fraction of words scored)."""
    unique_indices, word_ids = words.distinct()
    scores, is_scored = _score_words(words, unique_indices, tables, language_count)
    word_counts = np.maximum(words.counts, 1)
    # Words in a text are highly correlated, so scale the logits to grow only with the square root of the word count.
    logits = np.array(
        [np.bincount(words.owners, row[word_ids], len(word_counts)) for row in scores]
    ) / np.sqrt(word_counts)
    probability = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    coverage = (
        np.bincount(words.owners, is_scored[word_ids], len(word_counts)) / word_counts
    )
    return logits.argmax(axis=0).tolist(), (probability * coverage).tolist()
