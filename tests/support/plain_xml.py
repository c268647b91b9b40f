"""Reference citation XML reader built on the standard library's parser."""

import json
import re
from xml.etree import ElementTree

from pyspark.sql.types import ArrayType, LongType, StructType

from citeflow.sources.schemas import CITATION_SCHEMA

RECORD_SCHEMA = StructType.fromJson(json.loads(CITATION_SCHEMA.read_text()))


def parse_elements(content, tag="MedlineCitation"):
    """Parse each ``tag`` element in document order, returning ``None`` in place of malformed elements."""
    elements, parsed_offset = [], 0
    for match in re.finditer(rf"<{tag}[\s>]", content or ""):
        if match.start() < parsed_offset:
            continue
        text, end_tag, _ = content[match.start() :].partition(f"</{tag}>")
        try:
            elements.append(ElementTree.fromstring(text + end_tag))
            parsed_offset = match.start() + len(text)
        except ElementTree.ParseError:
            elements.append(None)
    return elements


def parse_valid_elements(content, tag="MedlineCitation"):
    return [element for element in parse_elements(content, tag) if element is not None]


def text_value(text):
    return (text or "").strip(" \t\r\n") or None


def parse_integer(text):
    text = text_value(text)
    return (
        int(text)
        if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _value(element, name, data_type):
    if isinstance(data_type, ArrayType):
        return [
            _convert_element(child, data_type.elementType)
            for child in element.findall(name)
        ] or None
    if name.startswith("_"):
        return _cast_leaf(
            "".join(element.itertext()) if name == "_VALUE" else element.get(name[1:]),
            data_type,
        )
    child = element.find(name)
    return None if child is None else _convert_element(child, data_type)


def _convert_element(element, data_type):
    if isinstance(data_type, StructType):
        return {
            field.name.lower(): _value(element, field.name, field.dataType)
            for field in data_type
        }
    return _cast_leaf("".join(element.itertext()), data_type)


def _cast_leaf(text, data_type):
    return parse_integer(text) if isinstance(data_type, LongType) else text_value(text)


def to_archive_row(record):
    """Convert a record from the XML schema to the ``citations`` table schema."""
    journal = record["medlinejournalinfo"]
    return record | {
        "pmid": get_nested_value(record, "pmid._value"),
        "version": get_nested_value(record, "pmid._version"),
        "journal_id": get_nested_value(journal, "nlmuniqueid"),
        "medlinejournalinfo": journal and {"country": journal["country"]},
    }


def parse_records(file):
    """Parse the well-formed records in a delivery table row into ``citations`` rows without a ``record_id``."""
    records = (
        to_archive_row(_convert_element(element, RECORD_SCHEMA))
        for element in parse_valid_elements(file["content"])
    )
    return [record | {"file_no": file["file_no"]} for record in records]


def parse_deletions(file):
    """Return the ``(pmid, version)`` pairs from a file's well-formed deletion notices."""
    pmid_elements = [
        child
        for notice in parse_valid_elements(file["content"], "DeleteCitation")
        for child in notice.findall("PMID")
    ]
    return [
        (parse_integer(child.text), parse_integer(child.get("Version")))
        for child in pmid_elements
    ]


def deduplicate_files(files):
    """Deduplicate files by ``file_no`` and return them in ascending order."""
    return [
        file for _, file in sorted({file["file_no"]: file for file in files}.items())
    ]


def get_latest_changes(files):
    """Map each changed ``(pmid, version)`` to its latest ``(file_no, record)``; ``record`` is ``None`` for deletions."""
    changes = {}
    for file in deduplicate_files(files):
        upserts = [
            (record["pmid"], record["version"], record)
            for record in parse_records(file)
        ]
        for pmid, version, record in upserts + [
            (*deleted_key, None) for deleted_key in parse_deletions(file)
        ]:
            if pmid is not None:
                changes[pmid, 1 if version is None else version] = (
                    file["file_no"],
                    record,
                )
    return changes


def get_nested_value(value, path):
    """Return the value at a dotted path in nested dictionaries, or ``None`` if an intermediate value is ``None``."""
    for key in path.split("."):
        value = None if value is None else value[key]
    return value


def collect_nested_values(value, path):
    """Return all non-null values at a dotted path in nested dictionaries, flattening lists and preserving order."""
    values = [value]
    for key in path.split("."):
        children = [parent[key] for parent in values if parent is not None]
        values = [
            item
            for child in children
            for item in (child if isinstance(child, list) else [child])
        ]
    return [item for item in values if item is not None]
