"""Reference implementations shared across tests: text normalization, author rows and connected components."""

import itertools
from collections import Counter, defaultdict

from citeflow.plans.records_sql import AUTHOR_ROWS_WITH_ORIGIN
from tests.support import plain_xml


def fold(text):
    return (text or "").strip(" ").lower() or None


def expected_author_rows(make_warehouse, files, predicate=lambda record: True):
    """Return the expected author rows for a delivery, with ``file_no`` as the first column."""
    records = [
        record
        for file in files
        for record in plain_xml.parse_records(file)
        if predicate(record)
    ]
    return drop_columns(
        make_warehouse(citations=records).query(AUTHOR_ROWS_WITH_ORIGIN), "record_id"
    )


def drop_columns(rows, *columns):
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def empty_strings_to_null(rows):
    return [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]


def find_connected_components(groups):
    """Map each node to the smallest node in its connected component; nodes that share a group are connected."""
    neighbours = defaultdict(set)
    for group in groups:
        for node in group:
            neighbours[node].update(group)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return component_by_node


def count_same_label_pairs(labels):
    """Count the unordered pairs of items that share a label."""
    return sum(size * (size - 1) // 2 for size in Counter(labels).values())


def split_into_batches(rows, num_batches):
    return list(map(list, itertools.batched(rows, -(-len(rows) // num_batches))))


def make_citation(
    pmid, authors=(), title=None, abstract=None, headings=(), year=2017, **overrides
):
    """Build a minimal synthetic citation; ``authors`` are author structs and ``headings`` are MeSH descriptor IDs."""
    article = {
        "articletitle": title,
        "abstract": {"abstracttext": [{"_value": abstract}]},
        "articledate": {"year": year},
        "authorlist": {"author": list(authors)},
    }
    heading_list = {
        "meshheading": [{"descriptorname": {"_ui": heading}} for heading in headings]
    }
    return {
        "record_id": pmid,
        "file_no": 1,
        "pmid": pmid,
        "article": article,
        "meshheadinglist": heading_list,
    } | overrides


def make_author(lastname, forename="", affiliation=None, identifier=None):
    return {
        "lastname": lastname,
        "forename": forename,
        "initials": "".join(part[0] for part in forename.split()),
        "affiliationinfo": [{"affiliation": affiliation}],
        "identifier": {"_value": identifier},
    }
