"""Tests that sketch-based jobs stay within their documented error bounds."""

import statistics
from collections import Counter, defaultdict

import pytest

from citeflow.plans import common_sql as sql
from citeflow.plans import keywords, quality, trends
from tests.support.plain import make_citation, fold
from tests.support.plain_xml import get_nested_value, collect_nested_values
from tests.support.warehouse import collect_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def authors_by_year(warehouse):
    author_lists_by_year = defaultdict(list)
    for record in warehouse.query(
        f"SELECT year, article FROM {sql.RECORDS} WHERE year IS NOT NULL"
    ):
        if authors := collect_nested_values(record, sql.AUTHORS):
            author_lists_by_year[record["year"]].append(authors)
    return author_lists_by_year


def assert_frequent_keywords(spark, warehouse):
    texts = (
        text
        for record in warehouse.rows("citations")
        for text in collect_nested_values(record, "keywordlist.keyword._value")
    )
    exact_counts = Counter(filter(None, map(fold, texts)))
    total = exact_counts.total()
    rows = collect_rows(keywords.frequent_keywords(spark, warehouse.dir))
    actual_keywords = [row["keyword"] for row in rows]
    assert actual_keywords and len(set(actual_keywords)) == len(actual_keywords)
    assert {
        keyword for keyword, count in exact_counts.items() if count >= 0.002 * total
    } <= set(actual_keywords)
    for row in rows:
        assert row["total"] == total
        assert exact_counts[row["keyword"]] >= 0.001 * total
        assert abs(row["approx_count"] - exact_counts[row["keyword"]]) <= 0.001 * total


def test_numeric_profile(spark, warehouse):
    records = warehouse.rows("citations")
    profile = collect_rows(quality.profile_numeric_columns(spark, warehouse.dir))
    assert len(profile) == 8
    for row in profile:
        path = (
            row["column_name"]
            .replace("articledate", sql.ARTICLE_DATE)
            .replace("pubdate", sql.ISSUE_DATE)
        )
        values = [
            value
            for record in records
            if (value := get_nested_value(record, path)) is not None
        ]
        assert list(row.values())[1:] == [
            len(values),
            len(records) - len(values),
            min(values),
            max(values),
            pytest.approx(statistics.mean(values)),
            pytest.approx(statistics.stdev(values)),
            approx_count(len(set(values))),
        ]


def test_authors_by_year(spark, warehouse):
    expected, cumulative_names = [], set()
    for year, author_lists in sorted(authors_by_year(warehouse).items()):
        named_authors = (
            author
            for authors in author_lists
            for author in authors
            if fold(author["lastname"])
        )
        if names := {
            f"{fold(author['lastname'])}, {fold(author['forename']) or ''}"
            for author in named_authors
        }:
            cumulative_names |= names
            expected.append(
                {
                    "year": year,
                    "authors": approx_count(len(names)),
                    "authors_to_date": approx_count(len(cumulative_names)),
                }
            )
    assert (
        collect_rows(
            trends.approx_authors_by_year(spark, warehouse.dir).orderBy("year")
        )
        == expected
    )


def test_team_size_quantiles(spark, warehouse):
    author_lists_by_year = authors_by_year(warehouse)
    rows = collect_rows(trends.team_size_quantiles(spark, warehouse.dir))
    assert sorted(row["year"] for row in rows) == sorted(author_lists_by_year)
    for row in rows:
        sizes = list(map(len, author_lists_by_year[row["year"]]))
        assert (row["records"], row["max_authors"]) == (len(sizes), max(sizes))
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in sizes
            assert sum(size <= row[column] for size in sizes) >= (
                quantile - 0.01
            ) * len(sizes)
            assert sum(size < row[column] for size in sizes) <= (quantile + 0.01) * len(
                sizes
            )


def test_frequent_keywords(spark, warehouse):
    assert_frequent_keywords(spark, warehouse)


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(
    spark, make_warehouse
):
    def make_citation_with_keywords(pmid):
        texts = [f"rare {pmid} {n}" for n in range(100)] + [
            f"every {n}" for n in range(1, 12) if pmid % n == 0
        ]
        return make_citation(
            pmid, keywordlist=[{"keyword": [{"_value": text} for text in texts]}]
        )

    assert_frequent_keywords(
        spark,
        make_warehouse(citations=list(map(make_citation_with_keywords, range(600)))),
    )
