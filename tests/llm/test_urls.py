"""Tests for listed and mined URL rules against reference implementations. All URLs are synthetic."""

import itertools
import random
from collections import Counter

from citeflow.llm import urls
from citeflow.llm.jobs import URL_RULES
from citeflow.sources.tables import create_inline_table
from tests.llm import plain
from tests.llm.texts import collect_by_id
from tests.support.warehouse import assert_same_rows

RULE_COLUMNS = "host string, path string, verdict string"
LABEL_COLUMNS = "url string, verdict string"
EDGE_CASE_URLS = [
    "http://WWW.Example.COM/en/a?b#c",
    "http://m.www.example.com/en/",
    "http://example.com/en/x",
    "http://example.com/EN/x",
    "http://badexample.com/en/x",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com:80/en/",
    "a/b?c://É.net/fr/\nx://d#e",
    "://net/es/",
    "example.com/en/",
    "",
    None,
]


def test_longest_matching_listed_rule_takes_precedence(spark, documents, as_if_large):
    listed_rules = create_inline_table(spark, URL_RULES, RULE_COLUMNS)
    mined_rules = urls.mine_rules(create_inline_table(spark, [], LABEL_COLUMNS))
    result_df = urls.filter_urls(
        documents(EDGE_CASE_URLS * 2), listed_rules, mined_rules, url_col="text"
    )
    expected = [plain.match_url_rule(url, URL_RULES) for url in EDGE_CASE_URLS * 2]
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [(*row[:3], row[3] or "allow") for row in expected],
    )


def test_mined_rules_match_brute_force_reference(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqr"
    examples = []
    for _ in range(120):
        words = sorted(rng.sample(letters, rng.choice([2, 5, 9, 17])))
        examples.append(
            (
                words,
                (
                    "block"
                    if {"a", "h", "r"} <= set(words) or rng.random() < 0.1
                    else "allow"
                ),
            )
        )
    counts = Counter(
        (tokens, verdict)
        for words, verdict in examples
        for size in (1, 2, 3)
        for tokens in itertools.combinations(words, size)
    )
    confidence = {
        rule: count / (counts[rule[0], "allow"] + counts[rule[0], "block"])
        for rule, count in counts.items()
    }
    strong_rules = {
        rule for rule in counts if counts[rule] >= 8 and confidence[rule] >= 0.8
    }
    expected = [
        (
            [f"path:{token}" for token in tokens],
            verdict,
            counts[tokens, verdict],
            confidence[tokens, verdict],
        )
        for tokens, verdict in strong_rules
        if not any(
            set(subset) < set(tokens)
            and subset_verdict == verdict
            and confidence[subset, subset_verdict] >= confidence[tokens, verdict]
            for subset, subset_verdict in strong_rules
        )
    ]
    rows = [
        (f"http:///{i}/{'/'.join(words)}", verdict)
        for i, (words, verdict) in enumerate(examples)
    ]
    labels_df = create_inline_table(
        spark, [*rows, *rows[:9], (None, "block"), ("http://a", None)], LABEL_COLUMNS
    )
    assert_same_rows(
        urls.mine_rules(labels_df, min_confidence=0.8, min_urls=8).drop("anchor"),
        expected,
    )


def test_blocks_token_combination_but_allows_individual_tokens(spark, documents):
    verdict_by_name = {
        "free-chips": "block",
        "free-books": "allow",
        "potato-chips": "allow",
    }
    labels = [
        (f"http://{name}.org/{i}", verdict)
        for name, verdict in verdict_by_name.items()
        for i in range(10)
    ]
    mined_rules = urls.mine_rules(create_inline_table(spark, labels, LABEL_COLUMNS))
    pages = documents(
        [
            "http://chips.for.free.info/",
            "http://free.info/",
            "http://chips.info/",
            "http://free-chips.com/",
        ]
    )
    rows = collect_by_id(
        urls.filter_urls(
            pages,
            create_inline_table(spark, URL_RULES, RULE_COLUMNS),
            mined_rules,
            url_col="text",
        )
    )
    assert [rows[doc_id]["verdict"] for doc_id in range(4)] == [
        "block",
        "allow",
        "allow",
        "allow",
    ]
    assert (rows[0]["mined_rule"], rows[3]["rule"]) == ("host:chips host:free", "com/")


def test_blocks_rare_abusive_hosts_despite_host_skew(spark, documents, as_if_large):
    url_counts = {
        "portal.org": 4000,
        "top-casino.org": 8,
        "spam-farm.org": 2,
        "pills.org": 1,
        "garden.org": 1,
    }
    pages = documents(
        [
            f"http://{host}/page/{i}"
            for host, count in url_counts.items()
            for i in range(count)
        ]
    )
    listed_rules = create_inline_table(spark, URL_RULES, RULE_COLUMNS)
    mined_rules = urls.mine_rules(urls.seed_labels(pages, listed_rules, url_col="text"))
    result_df = urls.filter_urls(pages, listed_rules, mined_rules, url_col="text")
    expected = [
        (host, "allow" if host in ("portal.org", "garden.org") else "block", n)
        for host, n in url_counts.items()
    ]
    assert_same_rows(result_df.groupBy("host", "verdict").count(), expected)


def test_block_rule_min_support_does_not_grow_with_allowed_url_count(spark):
    url_groups = [
        ("free/chips", "block", 5),
        ("rare", "block", 4),
        ("free", "allow", 2000),
        ("chips", "allow", 2000),
    ]
    labels = [
        (f"http://a.org/{path}/{i}", verdict)
        for path, verdict, count in url_groups
        for i in range(count)
    ]
    block_rules = urls.mine_rules(
        create_inline_table(spark, labels, LABEL_COLUMNS)
    ).filter("verdict = 'block'")
    assert_same_rows(
        block_rules.select("tokens", "support", "confidence"),
        [(["path:chips", "path:free"], 5, 1.0)],
    )


def test_seed_labels_block_listed_and_abusive_urls(spark, documents):
    expected = {
        "http://a.net/fr/": "block",
        "http://top-casino.org/": "block",
        "http://a.org/casino": "allow",
    }
    labels_df = urls.seed_labels(
        documents(expected),
        create_inline_table(spark, URL_RULES, RULE_COLUMNS),
        url_col="text",
    )
    assert_same_rows(labels_df, expected.items())
