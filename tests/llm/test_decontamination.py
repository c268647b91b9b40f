"""Tests for benchmark contamination detection against a brute-force sliding-window search."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeflow.llm import wu_manber
from citeflow.llm.decontamination import BLOCK_BYTES, find_contamination
from citeflow.sources.tables import create_inline_table
from tests.llm import plain
from tests.llm.texts import collect_by_id, generate_text

ITEM_COLUMNS = "item_id long, text string"


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 7), st.integers(2, 6), st.integers(0, 700))
def test_search_finds_every_occurrence(seed, pattern_length, alphabet_size, n_words):
    rng = np.random.default_rng(seed)
    words = rng.integers(alphabet_size, size=n_words, dtype=np.uint32)
    patterns = np.unique(
        rng.integers(alphabet_size, size=(12, pattern_length), dtype=np.uint32), axis=0
    )
    pattern_ids = {
        tuple(pattern): pattern_id
        for pattern_id, pattern in enumerate(patterns.tolist())
    }
    windows = (
        (start, tuple(words[start : start + pattern_length].tolist()))
        for start in range(n_words)
    )
    matches = wu_manber.search(words, wu_manber.build_tables(patterns))
    assert sorted(zip(*matches)) == [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_hits_match_reference_regardless_of_block_size(spark, documents, block_bytes):
    passage = generate_text(1, 40, "south").split()
    items = [
        (9, " ".join(passage)),
        (9, " ".join(passage)),
        (10, " ".join(passage[20:])),
        (11, "Short Ítem here"),
        (11, "solo"),
        (None, generate_text(2, 13, "east")),
        (12, "?!"),
        (13, None),
    ]
    texts = [
        f"{generate_text(1)} {', '.join(passage[5:38])}",
        " ".join(passage[:12]),
        " ".join(passage[12:24]),
        "SHORT Ítem_HERE, short ítem here",
        f"{generate_text(3, 19)} solo",
        f"{generate_text(3, 20)} solo",
        f"{generate_text(4, 100_000)} {generate_text(2, 13, 'east')} solo solo",
        None,
    ]
    rows = collect_by_id(
        find_contamination(
            documents(texts),
            create_inline_table(spark, items, ITEM_COLUMNS),
            block_bytes=block_bytes,
        )
    )
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        plain.compute_contamination(texts, items)
    ):
        row = rows[doc_id]
        assert [
            pos
            for span in row["hit_spans"]
            for pos in range(span["start"], span["end"])
        ] == hit_positions
        assert (row["n_words"], row["n_hit"], row["items"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
    assert {doc_id for doc_id in rows if rows[doc_id]["contaminated"]} == {0, 3, 4}
    assert rows[0]["items"] == ["10", "9"]


def test_empty_benchmark_produces_no_hits(spark, documents):
    [row] = collect_by_id(
        find_contamination(
            documents(["a b"]), create_inline_table(spark, [], ITEM_COLUMNS)
        )
    ).values()
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (2, 0, False)
