"""Tests for author profiles: edge-case records and shuffle volume. All names and affiliations are synthetic."""

from citeflow.plans.authors import author_profiles
from tests.support.plain import make_author, make_citation
from tests.support.warehouse import assert_same_rows


def test_profiles_handle_null_empty_and_duplicate_entries(spark, make_warehouse):
    affiliations = [
        None,
        {"affiliation": None},
        {"affiliation": " First "},
        {"affiliation": "Second"},
    ]
    duplicate_authors = [
        make_author("Ash"),
        None,
        make_author(" ASH ") | {"affiliationinfo": affiliations},
        make_author("Ash", affiliation="Later"),
    ]
    citations = [
        make_citation(
            1,
            [make_author("Ash", affiliation="Replaced"), make_author("Gone")],
            year=2018,
            journal_id=9,
            record_id=10,
        ),
        make_citation(1, duplicate_authors, year=2001, journal_id=7, version=1),
        make_citation(
            2,
            [make_author("Ash", affiliation="Undated"), make_author(" ", "Nameless")],
            year=None,
            journal_id=7,
        ),
        make_citation(3, [{"lastname": "Ash"}], year=2005),
        make_citation(
            4, [make_author("Birch", "Bo") | {"affiliationinfo": []}], year=None
        ),
        make_citation(5),
        make_citation(6, article=None),
    ]
    profiles = author_profiles(spark, make_warehouse(citations=citations).dir)
    assert_same_rows(
        profiles,
        [("ash, ", 3, 1, 2001, 2005, " First "), ("birch, bo", 1, 0, None, None, None)],
    )
    assert dict(profiles.dtypes)["journals"] == "bigint"


def test_does_not_shuffle_a_row_per_author_and_journal(
    spark, make_warehouse, shuffled_rows
):
    authors = [make_author(f"name{i}") for i in range(20)]
    warehouse = make_warehouse(
        citations=[make_citation(pmid, authors, journal_id=pmid) for pmid in range(100)]
    )
    expected = [(f"name{i}, ", 100, 100, 2017, 2017, None) for i in range(20)]
    assert_same_rows(author_profiles(spark, warehouse.dir), expected)
    assert shuffled_rows() <= 100
