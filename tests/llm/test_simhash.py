"""Tests for SimHash fingerprints, Hamming neighbours and near-duplicate groups against an all-pairs reference."""

import itertools
import random

import pytest
from pyspark.sql.functions import lit

from citeflow.llm import simhash
from citeflow.sources.tables import create_inline_table
from tests.llm import plain
from tests.llm.texts import collect_by_id, generate_text
from tests.support.warehouse import assert_same_rows


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"),
    [(2, simhash.BUCKET_LIMIT), (2, 16), (3, 16), (0, 1000)],
)
def test_finds_all_hamming_neighbours_even_in_skewed_buckets(
    spark, max_distance, bucket_limit
):
    rng = random.Random(5)
    fingerprints = {0, -1, -(2**63), 2**63 - 1}
    for flippable_bits in (range(8), range(56, 64), range(0, 64, 7), range(64)):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(200):
            flip_mask = sum(
                1 << bit for bit in rng.sample(flippable_bits, rng.randint(1, 4))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    pairs = itertools.combinations(sorted(fingerprints, reverse=True), 2)
    expected = [
        (left, right)
        for left, right in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]
    df = create_inline_table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    assert_same_rows(
        simhash.find_hamming_neighbours(df, max_distance, bucket_limit).distinct(),
        expected,
    )


def test_groups_are_connected_components(documents, as_if_large):
    base_text = generate_text(1, 3000)
    texts = [f"{base_text} {generate_text(2, 12 * step)}" for step in range(15)]
    texts += [
        None,
        "",
        " \t",
        "One",
        "one  TWO",
        "ONE two",
        "É a\xa0b c\x0bd\x1ce",
        "a a a a b",
        generate_text(3, 70_000),
    ]
    fingerprints = dict(enumerate(map(plain.simhash, texts)))
    rows = collect_by_id(simhash.find_near_duplicate_groups(documents(texts)))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in rows.items()
    } == fingerprints
    component_ids = plain.cluster_fingerprints(fingerprints)
    assert {
        doc_id: row["component_id"] for doc_id, row in rows.items()
    } == component_ids
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 2
        for doc_id in component_ids
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (None, "a  b"),
        (5, "c"),
        (None, "d"),
        (None, "d"),
        (3, None),
        (2, ""),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("fingerprint", "_row_key", "id", "least")
    }
    df = create_inline_table(spark, rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    groups_df = simhash.find_near_duplicate_groups(df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df,
        zip((doc_id for doc_id, _ in rows), [5, 5, 5, 5, 5, None, None, 2, 2]),
    )
    expected_rows = [(5, "a b"), (5, "c"), (None, "d"), (2, "")]
    assert_same_rows(
        simhash.drop_near_duplicates(df), [(*row, 0, 0, 0, 0) for row in expected_rows]
    )


def test_empty_input_returns_no_groups(documents):
    assert_same_rows(simhash.find_near_duplicate_groups(documents([])), [])
