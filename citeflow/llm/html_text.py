"""Extract visible text from HTML with browser-like layout: separated blocks, list markers and aligned table columns."""

import itertools
import re
import unicodedata
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from citeflow.llm import html_lists
from citeflow.llm.batches import sliced_udf
from citeflow.llm.columns import to_valid_utf8
from citeflow.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)

# A wider cell overflows its column rather than widening it, so that one long cell does not pad every row.
MAX_COLUMN_WIDTH = 80

_MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
_BLOCK_LAYOUT_TAGS = BLOCK_TAGS | {"caption", "legend", "option"}
_PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
_TEXT_INPUT_TYPES = frozenset(
    "button email number reset search submit tel text url".split()
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
_MAX_COLSPAN, _MAX_ROWSPAN = 1000, 65534
_WHITESPACE_PATTERN = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
# Python refuses to parse very long integers; any such character reference decodes to U+FFFD.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, including boilerplate. Does not shuffle.

    Paragraphs, headings, lists and tables are separated by a blank line, other blocks by a line break. List items are
    prefixed with ``*``, a number or a letter and indented by depth. Scripts, styles, the head, closed dialogs and
    details, and content hidden by a ``hidden`` or ``style`` attribute or an embedded stylesheet are omitted. Malformed
    markup is repaired, and a null or empty page yields an empty string. Duplicate rows are preserved, and an existing
    ``text`` column is overwritten.
    """

    def render_pages(column: pa.Array) -> list[str]:
        return [render(html) for html in column.to_pylist()]

    return pages.withColumn(
        "text", sliced_udf(render_pages, "string")(to_valid_utf8(html_col))
    )


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    normalized_html = _LONG_CHAR_REF_PATTERN.sub(
        r"&#\1", html.removeprefix("﻿").replace("\r\n", "\n").replace("\0", "")
    )
    return "\n".join(_render_lines(parse(normalized_html), _Inherited()))


@dataclass(frozen=True)
class _Inherited:
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False

    def within(self, element: Element) -> "_Inherited":
        overrides = {}
        if element.name in LIST_TAGS:
            overrides["in_list"] = True
        if element.name in _PREFORMATTED_TAGS or "white-space" in element.style:
            overrides["preformatted"] = element.style.get(
                "white-space", "pre"
            ).startswith(("pre", "break"))
        if element.style.get("visibility") in ("visible", "hidden", "collapse"):
            overrides["visible"] = element.style["visibility"] == "visible"
        return replace(self, **overrides) if overrides else self


class _PageBuffer:
    """Buffer of rendered lines. Line breaks and spaces are deferred until the next write so that they collapse."""

    def __init__(self):
        self.lines: list[list[str]] = []
        self.margins: list[str] = []
        self.counters = [html_lists.ListCounter()]
        self._breaks, self._space = 1, False

    def part(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def keep_apart(self, needs_space: bool) -> None:
        self._space |= needs_space

    def break_line(self) -> None:
        self._breaks += 1

    def write_flowing(self, text: str) -> None:
        text = _WHITESPACE_PATTERN.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_lines(self, lines: list[str]) -> None:
        for line_index, line in enumerate(lines):
            self._breaks += line_index > 0
            self.write(line)

    def write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self.lines += [[] for _ in range(self._breaks if self.lines else 1)]
            self.lines[-1] += self.margins
            # A list marker appears only on the item's first line.
            self.margins = [" " * len(margin) for margin in self.margins]
        elif self._space:
            self.lines[-1].append(" ")
        self.lines[-1].append(text)
        self._breaks, self._space = 0, False


def _render_lines(element: Element, inherited: _Inherited) -> list[str]:
    buffer = _PageBuffer()
    _render_node(element, buffer, inherited)
    return ["".join(line).rstrip(" ") for line in buffer.lines]


def _render_node(
    node: Element | str, buffer: _PageBuffer, parent_state: _Inherited
) -> None:
    if isinstance(node, str):
        if parent_state.visible and parent_state.preformatted:
            buffer.write_lines(node.split("\n"))
        else:
            buffer.write_flowing(node if parent_state.visible else " ")
        return
    if node.is_hidden:
        return
    if node.name == "br":
        buffer.break_line()
        return
    inherited = parent_state.within(node)
    breaks = _count_surrounding_breaks(node, parent_state)
    buffer.part(breaks)
    buffer.margins.append(
        _next_list_marker(node, buffer)
        if node.name == "li"
        else _INDENTS.get(node.name, "")
    )
    if node.name in LIST_TAGS:
        buffer.counters.append(_create_list_counter(node))
    for child in _get_flow_children(node):
        needs_space = isinstance(child, Element) and _needs_inline_spacing(child, node)
        buffer.keep_apart(needs_space)
        _render_node(child, buffer, inherited)
        buffer.keep_apart(needs_space)
    if node.name == "table":
        buffer.part(1)
        buffer.write_lines(_render_table(node, inherited))
    if node.name in LIST_TAGS:
        buffer.counters.pop()
    buffer.margins.pop()
    buffer.part(breaks)


def _needs_inline_spacing(element: Element, parent: Element) -> bool:
    """Return whether an element needs surrounding spaces on its line even if the source has no whitespace there."""
    return element.style.get("display") == "table-cell" or parent.style.get(
        "display", ""
    ).endswith(("flex", "grid"))


def _count_surrounding_breaks(element: Element, parent_state: _Inherited) -> int:
    display = element.style.get("display", "")
    if display.startswith(("inline", "contents", "table-cell")):
        return 0
    if element.name in _MARGIN_TAGS:
        return 1 if parent_state.in_list and element.name in LIST_TAGS else 2
    return int(
        element.name in _BLOCK_LAYOUT_TAGS
        or display in ("block", "flex", "grid", "list-item", "table", "table-row")
    )


def _get_flow_children(element: Element) -> list[Element | str]:
    children = element.children
    if element.name == "table":
        return [
            child
            for child in children
            if isinstance(child, str) or child.name not in ROW_GROUP_TAGS
        ]
    if element.name == "details" and "open" not in element.attributes:
        return _get_visible_children(element, {"summary"})[:1]
    if (
        element.name == "input"
        and element.attributes.get("type", "text").lower() in _TEXT_INPUT_TYPES
    ):
        return [f" {element.attributes.get('value', '')} "]
    if element.name in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        return [children[0].removeprefix("\n"), *children[1:]]
    return children


def _get_visible_children(
    parent: Element, tag_names: frozenset[str] | set[str]
) -> list[Element]:
    return [
        child
        for child in parent.children
        if not isinstance(child, str)
        and child.name in tag_names
        and not child.is_hidden
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_counter_style(element: Element, default: str) -> str:
    type_style = html_lists.STYLE_BY_TYPE.get(element.attributes.get("type"), default)
    return element.style.get(
        "list-style-type", element.style.get("list-style", type_style)
    )


def _create_list_counter(element: Element) -> html_lists.ListCounter:
    if element.name != "ol":
        return html_lists.ListCounter(
            _get_counter_style(element, html_lists.BULLET_STYLE)
        )
    start, step = (
        (len(_get_visible_children(element, {"li"})), -1)
        if "reversed" in element.attributes
        else (1, 1)
    )
    return html_lists.ListCounter(
        _get_counter_style(element, "decimal"),
        _get_int_attribute(element, "start", start),
        step,
    )


def _next_list_marker(item: Element, buffer: _PageBuffer) -> str:
    if item.style.get("display", "list-item") != "list-item":
        return ""
    counter = buffer.counters[-1]
    number = _get_int_attribute(item, "value", counter.number)
    counter.number = number + counter.step
    return html_lists.format_marker(_get_counter_style(item, counter.style), number)


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]
    alignment: str


def _build_table_rows(table: Element, inherited: _Inherited) -> list[list[_Cell]]:
    rows = []
    for group in sorted(
        _get_visible_children(table, ROW_GROUP_TAGS),
        key=lambda group: ("thead", "tbody", "tfoot").index(group.name),
    ):
        # Track row spans by mapping each cell's first column to its exclusive (end row, end column).
        span_ends: dict[int, tuple[int, int]] = {}
        for row_index, row in enumerate(_get_visible_children(group, {"tr"})):
            column, cells = 0, []
            for cell in _get_visible_children(row, CELL_TAGS):
                while span_ends.get(column, (0, 0))[0] > row_index:
                    column = span_ends[column][1]
                end = column + min(
                    max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
                )
                span_ends[column] = (
                    row_index
                    + (_get_int_attribute(cell, "rowspan", 1) or _MAX_ROWSPAN),
                    end,
                )
                alignment = cell.style.get(
                    "text-align", cell.attributes.get("align", "").lower()
                )
                cells.append(
                    _Cell(
                        column,
                        end,
                        _render_lines(cell, inherited.within(group).within(row)),
                        alignment,
                    )
                )
                column = end
            rows.append([cell for cell in cells if cell.lines])
    return rows


def _compute_column_positions(cells: list[_Cell]) -> dict[int, int]:
    """Map each column boundary to the smallest offset that fits the cells ending there."""
    cells_by_end = {
        edge: []
        for edge in sorted(
            {edge for cell in cells for edge in (cell.first_column, cell.end_column)}
        )
    }
    for cell in cells:
        cells_by_end[cell.end_column].append(cell)
    positions, offset = {}, 0
    for edge, edge_cells in cells_by_end.items():
        for cell in edge_cells:
            width = min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH)
            offset = max(offset, positions[cell.first_column] + width + _COLUMN_GAP)
        positions[edge] = offset
    return positions


def _render_table(table: Element, inherited: _Inherited) -> list[str]:
    rows = _build_table_rows(table, inherited)
    positions = _compute_column_positions(list(itertools.chain.from_iterable(rows)))
    lines = []
    for cells in rows:
        line_index = 0
        while cells := [cell for cell in cells if len(cell.lines) > line_index]:
            segments, offset = [], 0
            for cell in cells:
                text = cell.lines[line_index]
                start = positions[cell.first_column]
                extra_width = max(
                    positions[cell.end_column]
                    - _COLUMN_GAP
                    - start
                    - _display_width(text),
                    0,
                )
                start += {"right": extra_width, "center": extra_width // 2}.get(
                    cell.alignment, 0
                )
                padding = max(start - offset, _COLUMN_GAP if segments else 0)
                segments.append(" " * padding + text)
                offset += padding + _display_width(text)
            lines.append("".join(segments))
            line_index += 1
    return lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in ("W", "F"))
        for c in text
        if not unicodedata.combining(c)
    )
