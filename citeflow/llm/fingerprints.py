"""Similarity digests based on statistically improbable features (Roussev, 2010).

Every 64-byte window gets an entropy score, and scores are ranked by their rarity in the corpus. Each run of 64
consecutive windows votes for its rarest, and windows with enough votes become the text's features. The features are
inserted into a sequence of small Bloom filters, and similarity is the bit overlap beyond that expected by chance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.text import ColumnOrName
from citeflow.llm.batches import (
    sizes_to_offsets,
    splitmix64_mix,
    sliced_udf,
    iter_slices,
)
from citeflow.llm.columns import to_valid_utf8

WINDOW_BYTES = 64
MIN_VOTES = 16
MAX_SCORE = 1000
# Near-constant and near-random windows do not help identify their source text.
INFORMATIVE_SCORES = range(101, 991)
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
UNRANKED = MAX_SCORE + 1

_WINDOWS_AT_ONCE = 1 << 16
_POSITION_BITS = 20
# Significance threshold for an overlap, in standard deviations above its expected value.
_SIGNIFICANCE = 4
_FRACTION_BITS = 16


def _build_entropy_table() -> np.ndarray:
    """Return a byte value's entropy contribution by its count in a window, in fixed point so that sums are exact."""
    probabilities = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
    scores = -probabilities * np.log2(probabilities) / np.log2(WINDOW_BYTES) * MAX_SCORE
    return np.rint(np.append(0, scores) * (1 << _FRACTION_BITS)).astype(np.int32)


_ENTROPY_DELTAS = np.diff(_build_entropy_table())


def rank_by_rarity(documents: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank entropy scores by their frequency across all windows in the corpus, rarest first.

    Uninformative scores are ``UNRANKED``. Ties are broken by score, so a corpus with no windows is ranked in score
    order. Digests are only comparable if built with the same ranking, so save it to fingerprint later documents.
    """

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(UNRANKED + 1, np.int64)
        for texts in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            counts += np.bincount(_ScoredWindows(texts).scores, minlength=len(counts))
        yield pa.record_batch([np.arange(len(counts)), counts], ["score", "windows"])

    partial_counts = documents.select(to_valid_utf8(text_col).alias("text")).mapInArrow(
        count_scores, "score long, windows long"
    )
    totals = dict(partial_counts.groupBy("score").agg(F.sum("windows")).collect())
    ranks = np.full(UNRANKED + 1, UNRANKED, np.uint32)
    ranks[sorted(INFORMATIVE_SCORES, key=lambda score: totals.get(score, 0))] = (
        np.arange(len(INFORMATIVE_SCORES))
    )
    return ranks


def digest(text: ColumnOrName, ranks: np.ndarray) -> Column:
    """Compute the binary digest of a full text: one 256-byte Bloom filter per 160 features, rounded up.

    A null or empty text yields an empty digest. A text with no features (e.g. under 64 bytes) is hashed as one feature.
    """

    def compute_digests(texts: pa.Array) -> list[bytes]:
        windows = _ScoredWindows(texts)
        feature_starts = _select_popular_windows(windows.scores, ranks)
        hashes_by_text = np.split(
            windows.hashes(feature_starts),
            np.searchsorted(feature_starts, windows.text_starts[1:-1]),
        )
        return [
            _build_bloom_filters(
                hashes
                if len(hashes) or not data
                else np.array([xxhash.xxh64_intdigest(data)], np.uint64)
            )
            for data, hashes in zip(windows.texts, hashes_by_text)
        ]

    return sliced_udf(compute_digests, "binary")(to_valid_utf8(text))


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the chance-corrected fraction of bits shared by two digests: 0 if unrelated, 1 if identical.

    Each filter is scored against its best match in the other digest, so reordered passages still count. Null is treated
    as empty.
    """

    def compare_digests(left_digests: pa.Array, right_digests: pa.Array) -> list[float]:
        return [
            _compute_similarity(a or b"", b or b"")
            for a, b in zip(left_digests.to_pylist(), right_digests.to_pylist())
        ]

    return sliced_udf(compare_digests, "double")(left, right)


def with_fingerprints(
    documents: DataFrame, ranks: np.ndarray | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column with each text's ``digest``, computing ``ranks`` from the documents if omitted."""
    ranks = rank_by_rarity(documents, text_col) if ranks is None else ranks
    return documents.withColumn("fingerprint", digest(text_col, ranks))


class _ScoredWindows:
    """Concatenated texts with a window entropy score per byte offset; ``UNRANKED`` unless it fits within one text."""

    def __init__(self, column: pa.Array):
        self.texts = column.cast(pa.binary()).to_pylist()
        padding = bytes(2 * WINDOW_BYTES)
        self.data = np.frombuffer(b"".join([padding, *self.texts, padding]), np.uint8)
        self.text_starts = sizes_to_offsets([len(text) for text in self.texts]) + len(
            padding
        )
        chunk_starts = range(0, len(self.data) - WINDOW_BYTES + 1, _WINDOWS_AT_ONCE)
        self.scores = np.concatenate(
            [
                _compute_entropy_scores(
                    self.data[i : i + _WINDOWS_AT_ONCE + WINDOW_BYTES - 1]
                )
                for i in chunk_starts
            ]
        )
        for start in self.text_starts.tolist():
            self.scores[start - WINDOW_BYTES + 1 : start] = UNRANKED
        self.scores[: self.text_starts[0]] = self.scores[self.text_starts[-1] :] = (
            UNRANKED
        )

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        windows = np.lib.stride_tricks.sliding_window_view(self.data, WINDOW_BYTES)[
            starts
        ].view("<u8")
        hashes = np.zeros(len(starts), np.uint64)
        for lane in windows.T:
            hashes = splitmix64_mix(hashes + lane)
        return hashes


def _compute_entropy_scores(data: np.ndarray) -> np.ndarray:
    """Compute a rolling entropy score for every window, updated from the outgoing and incoming bytes."""
    equal_before = np.zeros(len(data), np.uint8)
    equal_after = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += is_equal
        equal_after[:-distance] += is_equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    return (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _FRACTION_BITS
    ).astype(np.uint16)


def _select_popular_windows(scores: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the positions of windows that have the lowest rank (leftmost on ties) in at least ``MIN_VOTES`` runs."""
    selected = []
    for chunk_start in range(
        WINDOW_BYTES, len(scores) - WINDOW_BYTES, _WINDOWS_AT_ONCE
    ):
        chunk_ranks = ranks.take(
            scores[
                chunk_start
                - WINDOW_BYTES : chunk_start
                + _WINDOWS_AT_ONCE
                + WINDOW_BYTES
            ]
        )
        minima = chunk_ranks << _POSITION_BITS | np.arange(
            len(chunk_ranks), dtype=np.uint32
        )
        for level in range(WINDOW_BYTES.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        # A window's votes are consecutive, so run-length encoding the minima gives the vote counts.
        boundaries = np.flatnonzero(
            np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        )
        popular = minima[boundaries[:-1][np.diff(boundaries) >= MIN_VOTES]]
        positions = (
            popular[popular >> _POSITION_BITS < UNRANKED] % (1 << _POSITION_BITS)
        ).astype(np.int64) - WINDOW_BYTES
        selected.append(
            chunk_start + positions[(positions >= 0) & (positions < _WINDOWS_AT_ONCE)]
        )
    return np.concatenate(selected)


def _build_bloom_filters(hashes: np.ndarray) -> bytes:
    features = np.fromiter(dict.fromkeys(hashes.tolist()), np.uint64)
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * (
        FILTER_BITS.bit_length() - 1
    )
    filters = np.zeros((-(-len(features) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    filter_indices = np.arange(len(features)) // FEATURES_PER_FILTER
    filters[filter_indices[:, None], (features[:, None] >> shifts) % FILTER_BITS] = True
    return np.packbits(filters).tobytes()


def _compute_similarity(left: bytes, right: bytes) -> float:
    if left == right or not left or not right:
        return float(left == right)
    sorted_digests = sorted((left, right), key=lambda data: (len(data), data))
    short_filters, long_filters = (
        np.frombuffer(data, np.uint64).reshape(-1, FILTER_BITS // 64)
        for data in sorted_digests
    )
    short_bits, long_bits = (
        np.bitwise_count(filters).sum(axis=1, dtype=np.int64)
        for filters in (short_filters, long_filters)
    )
    density = long_bits / FILTER_BITS
    matched_in_short = 0.0
    matched_in_long = np.zeros(len(long_filters))
    for bloom, bits in zip(short_filters, short_bits):
        overlap = np.bitwise_count(long_filters & bloom).sum(axis=1)
        expected = bits * density
        max_overlap = np.minimum(bits, long_bits)
        noise_floor = np.maximum(
            _SIGNIFICANCE
            * np.sqrt(expected * (1 - density) * (1 - bits / FILTER_BITS)),
            BITS_PER_FEATURE - 1,
        )
        adjusted_overlap = np.where(
            overlap - expected > noise_floor,
            (overlap - expected) / (max_overlap - expected) * max_overlap,
            0,
        )
        matched_in_short += adjusted_overlap.max()
        np.maximum(matched_in_long, adjusted_overlap, out=matched_in_long)
    return float(
        (matched_in_short + matched_in_long.sum())
        / (short_bits.sum() + long_bits.sum())
    )
