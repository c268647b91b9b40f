"""Tests for free-form query parsing and the side outputs of the search jobs."""

import gzip

import pytest

from citeflow.plans import search, search_sql
from citeflow.plans.query_text import DateRange, Term, parse_query
from tests.support.plain import make_citation
from tests.support.plain_xml import text_value
from tests.support.warehouse import assert_same_rows, collect_rows

# Expected hits for each query against the synthetic corpus, in rank order.
EXPECTED_IDS_BY_QUERY = {
    "aspirin": [1, 4, 2],
    "aspirin[ti]": [1],
    "aspirin & dose": [2],
    "aspirin NOT stroke[mh]": [4],
    "aspirin AND 2016:2018[pdat]": [1, 4],
    '"Heart Disease"': [3, 1, 2],
    "heart disease[mh:noexp]": [3],
    '"low dose"[tiab] OR (lee a[au] AND rest[ti])': [3, 2],
    '"dose low"': [],
    "2010[dp]": [2],
    "superseded": [],
    "rest OR aspirin dose": [2],
    "asthma OR 2010/01/01[pdat]": [4, 2],
    "2017[pdat] NOT (aspirin)": [3],
}


def as_delivered(value):
    """Return ordered (path, value) pairs for the non-null leaves, which are all that XML preserves."""
    if isinstance(value, dict):
        return [
            (f"{name}.{path}", leaf)
            for name in sorted(value)
            for path, leaf in as_delivered(value[name])
        ]
    if isinstance(value, list):
        return [pair for element in value for pair in as_delivered(element)]
    leaf = text_value(value) if isinstance(value, str) else value
    return [] if leaf is None else [("", leaf)]


def test_operators_apply_from_left_to_right():
    or_clause = [Term("a b", ("title",)), Term("c or (d)", ("abstract",)), "OR"]
    expected = [*or_clause, DateRange(20010101, 20020304), "AND"]
    assert parse_query('A  b[TI] OR "c OR (d)" [ab] 2001:2002/03/04[pdat]') == expected
    assert (
        parse_query("a OR b c")
        == parse_query("(a OR b) AND c")
        != parse_query("a OR (b c)")
    )
    assert parse_query("a b 2001[pdat]") == parse_query(
        "(" * 5000 + "a" + ")" * 5000 + "& b(2001:2001/12/31[ PDAT ])"
    )


@pytest.mark.parametrize(
    "text",
    [
        *(
            "",
            None,
            "a AND",
            "OR a",
            "(a",
            "a)",
            "a) OR (b",
            "a[colour]",
            '"a',
            "[ti]",
            "a AND ()",
            "a AND NOT b",
        ),
        *(
            "(a)[ti]",
            "a[ti][ab]",
            "a[ti",
            "a]",
            '" "',
            "a AND[ti]",
            "0000[pdat]",
            "2001:[pdat]",
            "2014/02/30[pdat]",
        ),
    ],
)
def test_malformed_queries_are_rejected(text):
    with pytest.raises(ValueError):
        parse_query(text)


def test_invalid_saved_searches_are_reported_with_reason(spark, odd, tmp_path):
    search.run_saved_searches(spark, odd.dir, str(tmp_path / "invalid"))
    expected = odd.query(
        f"SELECT search_id, status FROM ({search_sql.HIT_COUNTS}) WHERE status <> 'ok'"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "invalid")).select("search_id", "status"),
        expected,
    )


def test_recent_search_window_bounds_are_inclusive(spark, make_warehouse):
    headings = {"meshheading": [{"descriptorname": {"_value": "Stroke"}}] * 2}
    corpus = make_warehouse(
        citations=[
            make_citation(year, year=year, meshheadinglist=headings)
            for year in range(2000, 2004)
        ],
        search_terms=[{"list_name": "disease", "term": "STROKE"}],
    )
    recent_df = search.search_recent(spark, corpus.dir, as_of="2002-01-01", days=365)
    assert_same_rows(recent_df.select("pmid", "days_ago"), [(2001, 365), (2002, 0)])


def test_fetch_by_ids_writes_full_records(spark, odd, tmp_path):
    fetched_ids = {
        row["record_id"]
        for row in collect_rows(
            search.fetch_by_ids(spark, odd.dir, str(tmp_path / "out"))
        )
    }
    expected = [
        record for record in odd.rows("citations") if record["record_id"] in fetched_ids
    ]
    assert expected
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_archive_writes_standalone_search_partitions_and_hit_counts(
    spark, odd, tmp_path
):
    search.archive_search_datasets(spark, odd.dir, f"{tmp_path}/out")
    expected = odd.query(
        f"SELECT * EXCLUDE search_id FROM ({search_sql.SEARCH_DATASETS}) WHERE search_id = 1"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/author_rows.parquet/search_id=1"), expected
    )
    expected_counts = odd.query(
        f"SELECT search_id, hits FROM ({search_sql.HIT_COUNTS}) WHERE status = 'ok'"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out/hit_counts.parquet"), expected_counts
    )
