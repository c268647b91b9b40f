"""Tests for resolving affiliation strings to institutions. All addresses are synthetic."""

import re
from collections import defaultdict

import pytest

from citeflow.plans import institutions
from citeflow.plans.common_sql import AUTHORS, CURRENT_RECORDS
from tests.support.plain import make_author, make_citation
from tests.support.plain_xml import collect_nested_values
from tests.support.warehouse import assert_same_rows, collect_rows

ARDEN = ("University of Arden", "Arden", "Norland")
BIRCH = ("General Hospital", "Birchville", "Norland")
CEDAR = ("General Hospital", "Cedarton", "Norland")
HARVARD = ("Harvard Medical School", "Boston", "United States")
AFFILIATIONS = {
    "Department of Surgery, University of Arden, Arden, Norland.": [ARDEN],
    "School of Medicine, University of Arden, Arden, Norland. Electronic address: ab@arden.example": [
        ARDEN
    ],
    "ARDEN UNIV., Dept of Physics, 12 Mill Road, 40123 Ardén, Norland": [ARDEN],
    "University of Ardem, Arden, Norland": [ARDEN],
    "University of Arden, Arden": [ARDEN],
    "The University of Arden": [ARDEN],
    "General Hospital, Birchville, Norland": [BIRCH],
    "Heart Unit, Gen. Hosp., Birchville, Norland; Univ of Arden, Arden, Norland": [
        BIRCH,
        ARDEN,
    ],
    "General Hospital, Birchville, Norland; Eye Unit, General Hospital, Birchville": [
        BIRCH
    ],
    "General Hospital, Cedarton, Norland": [CEDAR],
    "General Hospital": [("General Hospital", None, None)],
    "Laboratory of Optics, ABC, Arden, Norland": [("ABC", "Arden", "Norland")],
    "ABD, Arden, Norland": [("ABD", "Arden", "Norland")],
    "Harvard Medical School, Boston, MA": [HARVARD],
    "Harvard Medical School, Boston, MA 02115, USA": [HARVARD],
    "Harvard Medical School, Boston, Massachusetts": [HARVARD],
    "Harvard\xa0Med. Sch.,\nBoston, U.S.A.": [HARVARD],
    "Elm College, Atlanta, Georgia": [("Elm College", "Atlanta", None)],
    "Elm College, Perth, Scotland": [("Elm College", "Perth", "United Kingdom")],
    "Elm College, Perth, Australia": [("Elm College", "Perth", "Australia")],
    "University of Paris 5": [("University of Paris 5", None, None)],
    "University of Paris V": [("University of Paris 5", None, None)],
    "University of Paris 6": [("University of Paris 6", None, None)],
    "University of Lyon I": [("University of Lyon I", None, None)],
    "University of Lyon II": [("University of Lyon II", None, None)],
    "University of Arde\u0301n, Ardne, NOR": [ARDEN],
    "cd@mail.example": [(None, None, None)],
    " ": [(None, None, None)],
}


@pytest.fixture(scope="module")
def spelt_variously(make_warehouse):
    citations = [
        make_citation(pmid, [make_author("Lee", "A", text)] * 2)
        for pmid, text in enumerate(AFFILIATIONS)
    ]
    coauthors = [make_author("Ito", "B", text) for text in list(AFFILIATIONS)[:2]]
    joint_citation = make_citation(
        100,
        [*coauthors, None, make_author("Roy")],
        year=2018,
        medlinejournalinfo={"country": "NORLAND"},
    )
    publisher_affiliations = [
        {
            "affiliation_id": pmid,
            "pmid": pmid,
            "affiliation": "General Hospital, Cedarton, Norland",
        }
        for pmid in (100, 999)
    ]
    return make_warehouse(
        citations=[*citations, joint_citation],
        publisher_affiliations=publisher_affiliations,
    )


def test_merges_spelling_variants_but_not_distinct_institutions_with_same_name(
    spark, spelt_variously
):
    resolved_df = institutions.resolve_institutions(spark, spelt_variously.dir)
    expected = [
        (text, *institution)
        for text, matches in AFFILIATIONS.items()
        for institution in matches
    ]
    assert_same_rows(
        resolved_df.select("affiliation", "institution", "city", "country"), expected
    )


def test_counts_each_citation_once_per_institution(spark, spelt_variously):
    output_df = institutions.institution_output_by_year(spark, spelt_variously.dir)
    assert_same_rows(
        output_df.filter("length(institution) > 3 AND country = 'Norland'").drop(
            "institution_id"
        ),
        [
            (*ARDEN, 2017, 8),
            (*ARDEN, 2018, 1),
            (*BIRCH, 2017, 3),
            (*CEDAR, 2017, 1),
            (*CEDAR, 2018, 1),
        ],
    )


def test_resolves_every_sample_affiliation_to_expected_institution(
    spark, sample, make_warehouse
):
    pmids_by_text = defaultdict(set)
    for record in sample.query(f"SELECT pmid, article FROM {CURRENT_RECORDS}"):
        for text in collect_nested_values(
            record, f"{AUTHORS}.affiliationinfo.affiliation"
        ):
            pmids_by_text[text].add(record["pmid"])
    expected = [
        (text, *re.split(r", |\.", text)[1:4], len(pmids_by_text[text]))
        for text in pmids_by_text
    ]
    warehouse = make_warehouse(citations=sample.rows("citations"))
    assert_same_rows(
        institutions.resolve_institutions(spark, warehouse.dir).drop("institution_id"),
        expected,
    )


def test_preserves_all_edge_case_affiliations(spark, odd):
    records = odd.query(f"SELECT article FROM {CURRENT_RECORDS}")
    texts = {
        text
        for record in records
        for text in collect_nested_values(
            record, f"{AUTHORS}.affiliationinfo.affiliation"
        )
    }
    assert {
        row["affiliation"]
        for row in collect_rows(institutions.resolve_institutions(spark, odd.dir))
    } == texts
