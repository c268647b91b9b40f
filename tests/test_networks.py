"""Test author identities and coauthor components against graph traversal, and PageRank against an exact solution."""

from collections import Counter

import numpy as np
import pytest

from citeflow.plans import authors, networks
from citeflow.plans.common_sql import AUTHOR_ENTRIES, CURRENT_RECORDS
from tests.support.plain import make_citation, fold, find_connected_components
from tests.support.plain_xml import get_nested_value, collect_nested_values
from tests.support.warehouse import assert_same_rows, collect_rows


def expected_identities(warehouse):
    # Author entry nodes sort before attribute nodes, so each component's minimum node is an author entry.
    node_groups = []
    for entry in warehouse.query(f"FROM {AUTHOR_ENTRIES}"):
        identifier = fold(
            (get_nested_value(entry, "author.identifier._value") or "")
            .rpartition("/")[2]
            .replace("-", "")
        )
        affiliations = filter(
            None,
            map(
                fold, collect_nested_values(entry, "author.affiliationinfo.affiliation")
            ),
        )
        attribute_nodes = [(1, identifier)] * bool(identifier) + [
            (2, entry["name"], text) for text in affiliations
        ]
        node_groups.append([(0, entry["pmid"], entry["author_no"]), *attribute_nodes])
    person_by_entry = {
        node[1:]: min_node[1:]
        for node, min_node in find_connected_components(node_groups).items()
        if node[0] == 0
    }
    entry_counts = Counter(person_by_entry.values())
    return [
        (*entry, *person, entry_counts[person])
        for entry, person in person_by_entry.items()
    ]


def assert_exact_ranks(spark, warehouse):
    records = warehouse.query(
        f"SELECT pmid, commentscorrectionslist FROM {CURRENT_RECORDS}"
    )
    index = {record["pmid"]: i for i, record in enumerate(records)}
    adjacency = np.zeros((len(index), len(index)))
    for record in records:
        for link in collect_nested_values(
            record, "commentscorrectionslist.commentscorrections"
        ):
            if link["_reftype"] == "Cites" and get_nested_value(
                link, "pmid._value"
            ) in index.keys() - {record["pmid"]}:
                adjacency[
                    index[get_nested_value(link, "pmid._value")], index[record["pmid"]]
                ] = 1
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(index)
    )
    exact_scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix, np.full(len(index), 0.15)
    )
    ranks = collect_rows(networks.citation_rank(spark, warehouse.dir))
    assert sorted(row["pmid"] for row in ranks) == sorted(index)
    for row in ranks:
        assert row["cited_by"] == adjacency[index[row["pmid"]]].sum()
        assert row["score"] == pytest.approx(
            exact_scores[index[row["pmid"]]], rel=0.001
        )


def test_author_identities(spark, warehouse):
    assert_same_rows(
        authors.author_identities(spark, warehouse.dir), expected_identities(warehouse)
    )


def test_author_identities_with_large_input_config(spark, sample, as_if_large):
    assert_same_rows(
        authors.author_identities(spark, sample.dir), expected_identities(sample)
    )


def test_coauthor_components(spark, warehouse, as_if_large):
    teams = warehouse.query(
        f"SELECT list(name) AS names FROM {AUTHOR_ENTRIES} GROUP BY pmid"
    )
    components = find_connected_components(team["names"] for team in teams)
    sizes = Counter(components.values())
    expected = [
        (name, component, sizes[component]) for name, component in components.items()
    ]
    assert_same_rows(networks.coauthor_components(spark, warehouse.dir), expected)


def test_citation_rank(spark, warehouse):
    assert_exact_ranks(spark, warehouse)


def test_citation_rank_with_rank_sink_cycle(spark, make_warehouse):
    def make_citing_record(pmid, cited_pmid):
        links = [{"_reftype": "Cites", "pmid": {"_value": cited_pmid}}]
        return make_citation(
            pmid, commentscorrectionslist={"commentscorrections": links}
        )

    citations = [
        make_citing_record(1, 2),
        make_citing_record(99, 1000),
        *(make_citing_record(pmid, 1) for pmid in range(2, 12)),
    ]
    assert_exact_ranks(spark, make_warehouse(citations=citations))
