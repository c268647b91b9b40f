"""Tests that digest feature selection matches a brute-force reference and that similarity identifies related texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from citeflow.llm import fingerprints
from citeflow.llm.fingerprints import MIN_VOTES, UNRANKED, WINDOW_BYTES
from citeflow.sources.tables import create_inline_table
from tests.llm.texts import collect_by_id, generate_text


@pytest.fixture(scope="module")
def ranks(documents):
    return fingerprints.rank_by_rarity(
        documents([generate_text(seed) for seed in range(40)])
    )


def compute_entropy_scores(data):
    windows = (
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    )
    distributions = (
        [count / WINDOW_BYTES for count in Counter(window).values()]
        for window in windows
    )
    return [
        -1000 * sum(p * math.log(p, WINDOW_BYTES) for p in distribution)
        for distribution in distributions
    ]


def test_selects_windows_meeting_vote_threshold(ranks, monkeypatch):
    monkeypatch.setattr(fingerprints, "_WINDOWS_AT_ONCE", 500)
    texts = [
        generate_text(1),
        "short",
        generate_text(2, 12),
        "a" * 300 + generate_text(3, language="east"),
    ]
    windows = fingerprints._ScoredWindows(pa.array(texts))
    expected = []
    for text, offset in zip(texts, windows.text_starts):
        exact_scores = compute_entropy_scores(text.encode())
        scores = windows.scores[offset : offset + len(exact_scores)]
        assert scores == pytest.approx(np.array(exact_scores) - 0.5, abs=0.501)
        runs = (
            range(max(start, 0), min(start + WINDOW_BYTES, len(exact_scores)))
            for start in range(1 - WINDOW_BYTES, len(exact_scores))
        )
        votes = Counter(min(run, key=ranks[scores].__getitem__) for run in runs if run)
        expected += [
            offset + pos
            for pos in sorted(votes)
            if votes[pos] >= MIN_VOTES and ranks[scores[pos]] < UNRANKED
        ]
    assert (
        fingerprints._select_popular_windows(windows.scores, ranks).tolist() == expected
    )


def test_common_scores_rank_after_rare_ones(ranks):
    counts = Counter(
        int(score)
        for seed in range(5)
        for score in compute_entropy_scores(generate_text(seed).encode())
    )
    assert ranks[counts.most_common(1)[0][0]] > ranks[min(counts)] > ranks[200]
    assert ranks[0] == ranks[1000] == UNRANKED


def test_similarity_is_symmetric_and_reflects_text_overlap(spark, ranks):
    text_a = generate_text(1, 4000)
    text_b = generate_text(2, 4000)
    long_text = generate_text(3, 100_000)
    cases = [
        (text_a, text_a, 1, 1),
        (None, "", 1, 1),
        ("tiny", "tiny", 1, 1),
        ("tiny", "wee", 0, 0),
        ("", text_a, 0, 0),
        ("tiny", long_text, 0, 0.01),
        (text_a, text_b, 0, 0.02),
        (
            text_a,
            text_a[: len(text_a) * 3 // 4] + text_b[: len(text_a) // 4],
            0.65,
            0.85,
        ),
        (text_a, text_a[: len(text_a) // 4] + text_b[len(text_a) // 4 :], 0.15, 0.35),
        (text_a + text_b, text_b + text_a, 0.45, 1),
        (long_text, f"{long_text} {generate_text(4)}", 0.99, 0.99999),
    ]
    pairs_df = create_inline_table(
        spark,
        [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)],
        "doc_id int, a string, b string",
    )
    left, right = (fingerprints.digest(column, ranks) for column in "ab")
    similarity_cols = fingerprints.digest_similarity(left, right).alias(
        "there"
    ), fingerprints.digest_similarity(right, left).alias("back")
    rows = collect_by_id(pairs_df.select("doc_id", *similarity_cols))
    for doc_id, (*_, min_similarity, max_similarity) in enumerate(cases):
        assert (
            min_similarity
            <= rows[doc_id]["there"]
            == rows[doc_id]["back"]
            <= max_similarity
        ), doc_id
