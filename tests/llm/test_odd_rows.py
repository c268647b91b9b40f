"""Edge-case tests for each operator: null, empty and long texts, duplicates, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit

from citeflow.llm import (
    bpe,
    decontamination,
    fingerprints,
    html_text,
    language,
    licenses,
    sanitisation,
    toxicity,
    urls,
)
from citeflow.sources.tables import create_inline_table
from tests.llm.texts import generate_text
from tests.support.warehouse import collect_rows

COLUMNS = "doc_id long, body string, lang string, toxic int"
# Synthetic rows; the email address is fictitious.
EDGE_CASE_ROWS = [
    (1, None, "north", 1),
    (2, "", None, 0),
    (3, " \n\t", "north", None),
    (4, f"{generate_text(4, 150_000)} ann@mail.example", "north", 0),
    (5, "x" * 200_000, None, None),
    *[(6, f"{generate_text(6)} ann@mail.example", "north", 1)] * 3,
    (6, generate_text(7, language="south"), "south", 0),
    (None, "\U0001f9ec naïve İ", None, None),
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "text key _key _found _salt _ranks _rare_ids word words ids id label count score predicted lang_pred spans "
    "sanitised fingerprint license licenses findings items n_words n_hit contaminated url host path rule verdict"
).split()


def scan_licenses(rows):
    return licenses.scan_licenses(
        rows, licenses.fit_licenses(rows, text_col="body"), text_col="body"
    )


def score_toxicity(rows):
    return toxicity.score_toxicity(
        rows, toxicity.fit_toxicity(rows, rows, text_col="body"), "body"
    )


def find_contamination(rows):
    benchmark_df = create_inline_table(
        rows.sparkSession,
        [(1, generate_text(6, 20)), (None, None)],
        "item_id long, text string",
    )
    return decontamination.find_contamination(rows, benchmark_df, text_col="body")


def identify_languages(rows):
    return language.identify_languages(
        rows, language.fit_languages(rows, text_col="body"), "body"
    )


def filter_urls(rows):
    rules_df = create_inline_table(
        rows.sparkSession,
        [("com", None, "block")],
        "host string, path string, verdict string",
    )
    return urls.filter_urls(
        rows,
        rules_df,
        urls.mine_rules(urls.seed_labels(rows, rules_df, url_col="body")),
        "body",
    )


# Each operator paired with its expected output for null or empty text.
OPERATORS = {
    "sanitise": (
        lambda rows: sanitisation.sanitise(rows, text_col="body"),
        {"spans": []},
    ),
    "extract_text": (lambda rows: html_text.extract_text(rows, "body"), {"text": ""}),
    "fingerprint": (
        lambda rows: fingerprints.with_fingerprints(rows, text_col="body"),
        {"fingerprint": b""},
    ),
    "scan_licenses": (
        scan_licenses,
        {"license": "unknown", "licenses": [], "findings": []},
    ),
    "score_toxicity": (score_toxicity, {"predicted": 0}),
    "find_contamination": (
        find_contamination,
        {"n_words": 0, "n_hit": 0, "items": [], "contaminated": False},
    ),
    "identify_languages": (identify_languages, {"lang_pred": "und", "score": 0.0}),
    "encode": (
        lambda rows: bpe.encode(rows, bpe.WordTokenizer(), 50, text_col="body"),
        {"ids": []},
    ),
    "filter_urls": (
        filter_urls,
        {"host": "", "path": "", "rule": None, "verdict": "allow"},
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_returns_defaults_for_empty_text(spark, name):
    operator, expected_defaults = OPERATORS[name]
    extra_columns = {column: lit("mine") for column in CONFLICTING_COLUMNS} | {
        "a.b": create_map(lit(1), lit(2))
    }
    result_df = operator(
        create_inline_table(spark, EDGE_CASE_ROWS, COLUMNS).withColumns(extra_columns)
    )
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = collect_rows(result_df)
    assert Counter(tuple(row.values())[:4] for row in rows) == Counter(EDGE_CASE_ROWS)
    assert all(
        row[column] == "mine"
        for row in rows
        for column in ("key", "_key", "_found", "_salt", "_ranks", "word")
    )
    assert all(
        row.items() >= expected_defaults.items() for row in rows if not row["body"]
    )
    first, *duplicates = (
        row for row in rows if (row["doc_id"], row["toxic"]) == (6, 1)
    )
    assert duplicates == [first, first]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, expected_defaults = OPERATORS[name]
    result_df = operator(create_inline_table(spark, [], COLUMNS))
    assert set(expected_defaults) <= set(result_df.columns)
    assert not collect_rows(result_df)
