"""Profile the structure of XML records: which paths occur, which repeat, and what kinds of value they hold.

Spark's built-in inference returns only a schema. It cannot report how many files contain a path, and it infers types,
such as dates and decimals, that may not fit the next delivery.

Spark reduces each record to a skeleton, with text and numbers replaced by placeholders. A batch of skeletons has few
distinct tags, and only those are parsed individually. Nesting, paths and repeat counts are then computed with
vectorized operations on the whole batch.
"""

import itertools
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from citeflow.session import set_default_arrow_batch_size
from citeflow.sources import markup, xml

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Value kinds from narrowest to widest, so the maximum seen at a path can represent all of its values.
NO_VALUE, INTEGER, TEXT = range(3)

_INTEGER_TEXT = re.compile(r"([+-]?)0*([0-9]{1,19})")
_CHARACTER_REFERENCE = re.compile(r"&#(x?)0*([0-9a-fA-F]+);")
_TAG_AND_TEXT = re.compile(
    rf"(/?)([^\s/>]+)({markup.TAG_REMAINDER_PATTERN})(.*)", re.DOTALL | re.ASCII
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)\s*=\s*(["'])(.*?)\2""", re.DOTALL | re.ASCII)
_PATH_STATS_COLUMNS = {
    "file_no": "long",
    "file_name": "string",
    "xpath": "string",
} | dict.fromkeys(
    ("records", "max_repeats", "kind", "occurrences", "with_value"), "long"
)
# Approximate skeleton bytes per slice, unless a single record is larger. Working memory is a multiple of this.
_SLICE_BYTES = 1 << 19


def profile_paths_per_file(records_df: DataFrame) -> DataFrame:
    """Compute statistics for the well-formed records by file and path.

    ``xpath`` is relative to the record, e.g. ``PMID/@Version``. ``records`` counts the records that contain the path,
    ``max_repeats`` is its maximum count under one parent, and ``kind`` is its widest value kind. ``occurrences`` is
    its total count, and ``with_value`` counts the occurrences that directly contain text.
    """
    set_default_arrow_batch_size(records_df.sparkSession)
    return (
        records_df.filter(xml.is_well_formed(col("xml")))
        .select("file_no", "file_name", _to_skeleton(col("xml")).alias("skeleton"))
        .mapInArrow(
            _profile_batches, ", ".join(map(" ".join, _PATH_STATS_COLUMNS.items()))
        )
        .groupBy("xpath", "file_no", "file_name")
        .agg(*path_stats_aggregates())
    )


def path_stats_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial statistics for a path."""
    sums = (
        F.sum(name).alias(name) for name in ("records", "occurrences", "with_value")
    )
    return [*sums, *(F.max(name).alias(name) for name in ("max_repeats", "kind"))]


def _to_skeleton(record: Column) -> Column:
    """Replace text with ``x`` and short numbers with ``0`` in a well-formed record.

    Comments, processing instructions and CDATA markup are removed.
    """
    numeric_char = r"[\s0-9+-]"
    without_comments = regexp_replace(
        record, f"(?s)({markup.CDATA})|{markup.COMMENT_OR_PI_PATTERN}", "$1"
    )
    numbers_unwrapped = regexp_replace(
        without_comments,
        rf"(?s)<!\[CDATA\[({numeric_char}*+)\]\]>|({markup.CDATA})",
        "$1$2",
    )
    has_sections = record.contains("<!") | record.contains("<?")
    without_sections = when(
        has_sections, regexp_replace(numbers_unwrapped, f"(?s){markup.CDATA}", "x")
    ).otherwise(record)
    # The last ">" before a "<" is never inside a tag.
    text_masked = regexp_replace(
        without_sections, rf">(?:{numeric_char}++|&#\w++;)*+[^<>]++<", ">x<"
    )
    return regexp_replace(text_masked, ">[0-9]{1,18}+<", ">0<")


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["skeleton"]).to_numpy()) // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in itertools.pairwise([*starts.tolist(), len(batch)]):
            yield from _compute_path_stats(batch[start:end]).to_batches()


def _compute_path_stats(records: pa.RecordBatch) -> pa.Table:
    names, name_ids, depth_deltas, kinds = _parse_events(records["skeleton"])
    depths = np.cumsum(depth_deltas)
    start_events = np.flatnonzero(depth_deltas > 0)
    # Nodes are indexed in start event order. An event belongs to the most recently opened node at its depth.
    nodes_by_depth = np.argsort(depths[start_events], kind="stable")
    sorted_keys = (depths[start_events] * len(depth_deltas) + start_events)[
        nodes_by_depth
    ]

    def find_node(depth: np.ndarray, event: np.ndarray) -> np.ndarray:
        return nodes_by_depth[
            np.searchsorted(sorted_keys, depth * len(depth_deltas) + event, "right") - 1
        ]

    node_kinds = np.zeros(len(start_events), np.int64)
    value_events = np.flatnonzero(kinds)
    np.maximum.at(
        node_kinds, find_node(depths[value_events], value_events), kinds[value_events]
    )
    parents = find_node(depths[start_events] - 1, start_events)
    record_ids = np.cumsum(depths[start_events] == 1) - 1

    xpaths, path_ids = [""], np.zeros(len(start_events), np.int64)
    for level in np.split(
        nodes_by_depth,
        np.flatnonzero(np.diff(depths[start_events][nodes_by_depth])) + 1,
    )[1:]:
        path_keys, key_indices = np.unique(
            path_ids[parents[level]] * len(names) + name_ids[start_events[level]],
            return_inverse=True,
        )
        path_ids[level] = len(xpaths) + key_indices
        xpaths += [
            f"{xpaths[key // len(names)]}/{names[key % len(names)]}"
            for key in path_keys.tolist()
        ]

    nodes = pa.table(
        {"record": record_ids, "path": path_ids, "parent": parents, "kind": node_kinds}
    )
    per_record = _aggregate_per_record(nodes.filter(path_ids > 0))
    file_info = records.select(["file_no", "file_name"]).take(
        per_record["record"].combine_chunks()
    )
    xpath = pa.array([path[1:] for path in xpaths]).take(per_record["path"])
    stats = pa.table(
        [*file_info.columns, xpath, *per_record.columns],
        [*list(_PATH_STATS_COLUMNS)[:3], *per_record.column_names],
    )
    aggregations = [
        ("record", "count"),
        ("repeats", "max"),
        ("kind", "max"),
        ("occurrences", "sum"),
        ("with_value", "sum"),
    ]
    return (
        stats.group_by(list(_PATH_STATS_COLUMNS)[:3], False)
        .aggregate(aggregations)
        .rename_columns(list(_PATH_STATS_COLUMNS))
    )


def _aggregate_per_record(nodes: pa.Table) -> pa.Table:
    flagged_nodes = nodes.append_column("valued", pc.sign(nodes["kind"]))
    per_parent = flagged_nodes.group_by(["record", "path", "parent"], False).aggregate(
        [("kind", "count"), ("kind", "max"), ("valued", "sum")]
    )
    aggregations = [
        ("kind_count", "max"),
        ("kind_max", "max"),
        ("kind_count", "sum"),
        ("valued_sum", "sum"),
    ]
    per_record = per_parent.group_by(["record", "path"], False).aggregate(aggregations)
    return per_record.rename_columns(
        ["record", "path", "repeats", "kind", "occurrences", "with_value"]
    )


def _parse_events(
    skeletons: pa.Array,
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Parse skeletons into start events (depth +1) and end events (depth -1) for elements and attributes.

    Return the distinct names and, for each event, its name index, depth delta and the kind of the text that follows.
    """
    tokens = pc.split_pattern(skeletons, "<").flatten().dictionary_encode()
    event_list_type = pa.list_(
        pa.struct({"name": pa.string(), "step": pa.int64(), "kind": pa.int64()})
    )
    token_events = pa.array(
        map(_parse_token, tokens.dictionary.to_pylist()), event_list_type
    )
    names, depth_deltas, kinds = token_events.values.flatten()
    event_indices = pa.ListArray.from_arrays(
        token_events.offsets, np.arange(len(depth_deltas))
    )
    document_order = event_indices.take(tokens.indices).flatten().to_numpy()
    encoded_names = names.dictionary_encode()
    return encoded_names.dictionary.to_pylist(), *(
        array.to_numpy()[document_order]
        for array in (encoded_names.indices, depth_deltas, kinds)
    )


def _parse_token(token: str) -> list[tuple[str, int, int]]:
    if not token:
        return []
    is_end_tag, name, tag_remainder, text = _TAG_AND_TEXT.fullmatch(token).groups()
    if is_end_tag:
        return [(name, -1, _infer_value_kind(text))]
    is_self_closing = tag_remainder.endswith("/>")
    events = [(name, 1, NO_VALUE if is_self_closing else _infer_value_kind(text))]
    for attribute, _, value in _ATTRIBUTE.findall(tag_remainder):
        events += [(f"@{attribute}", 1, _infer_value_kind(value)), (name, -1, NO_VALUE)]
    return events + [(name, -1, _infer_value_kind(text))] * is_self_closing


def _infer_value_kind(value: str) -> int:
    decoded = _CHARACTER_REFERENCE.sub(
        lambda reference: chr(int(reference[2], 16 if reference[1] else 10)), value
    )
    if not (stripped := decoded.strip(" \t\r\n")):
        return NO_VALUE
    integer_match = _INTEGER_TEXT.fullmatch(stripped)
    return (
        INTEGER
        if integer_match
        and -(2**63) <= int(integer_match[1] + integer_match[2]) < 2**63
        else TEXT
    )


def schema_from_paths(path_stats: Iterable[Row]) -> StructType:
    """Build the record schema from one row of statistics per path.

    An element that directly contains text in most occurrences is read as text, and its child elements are treated as
    inline formatting.
    """
    children = defaultdict(dict)
    for stats in path_stats:
        parent, _, name = stats.xpath.rpartition("/")
        children[parent][name] = stats

    def build_struct(types: dict[str, DataType]) -> StructType:
        return StructType([StructField(name, types[name]) for name in sorted(types)])

    def infer_child_types(xpath: str, prefix: str = "") -> dict[str, DataType]:
        return {
            name.replace("@", "_"): infer_type(child)
            for name, child in children[xpath].items()
            if name.startswith(prefix)
        }

    def infer_type(stats: Row) -> DataType:
        data_type = LongType() if stats.kind == INTEGER else StringType()
        if child_types := infer_child_types(
            stats.xpath, "@" if 2 * stats.with_value > stats.occurrences else ""
        ):
            data_type = build_struct(
                child_types
                if stats.kind == NO_VALUE
                else child_types | {"_VALUE": data_type}
            )
        return ArrayType(data_type) if stats.max_repeats > 1 else data_type

    return build_struct(infer_child_types(""))
