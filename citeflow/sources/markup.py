"""Regular expressions for finding XML record boundaries and stripping markup before values are parsed."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

# Delimiters of CDATA sections, comments and processing instructions (PIs). Tags inside these sections are plain text.
SECTION_DELIMITERS = ((r"<!\[CDATA\[", r"\]\]>"), ("<!--", "-->"), (r"<\?", r"\?>"))
CDATA, _COMMENT, _INSTRUCTION = (
    f"{opening}.*?{closing}" for opening, closing in SECTION_DELIMITERS
)
COMMENT_OR_PI_PATTERN = f"{_COMMENT}|{_INSTRUCTION}"
# Matches the rest of a tag after its name. Attribute values may contain ">".
TAG_REMAINDER_PATTERN = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""


def record_pattern(tag: str) -> str:
    """Build a regex that matches a record from its start tag to the next end tag.

    If the end tag is missing, the match stops at the next start tag outside any section, or at the end of the input.
    """
    name = re.escape(tag)
    sections = "|".join(
        f"{opening}(?:(?!</{name}>).)*?{closing}"
        for opening, closing in SECTION_DELIMITERS
    )
    return rf"(?s)<{name}[\s>](?:[^<]++|<(?![!?]|{name}[\s>]|/{name}>)|{sections}|<[!?])*+(?:</{name}>)?"


def unclosed_section_pattern() -> str:
    """Build a regex that matches text ending inside an unclosed CDATA section, comment or PI."""
    openings = "|".join(opening for opening, _ in SECTION_DELIMITERS)
    return rf"(?s)\A(?:[^<]++|(?!{openings})<|{CDATA}|{COMMENT_OR_PI_PATTERN})*+<"


def may_have_inline_markup(xml: Column, text_elements: Iterable[str]) -> Column:
    """Return a cheap pre-check that is true if a record has a comment or PI, or markup inside ``text_elements``."""
    return xml.rlike(
        rf"<(?!/)(?:!--|\?|(?=[^<]*+<[^/])(?:{_alternation_pattern(text_elements)})[\s>])"
    )


def strip_inline_markup(xml: Column, text_elements: Iterable[str]) -> Column:
    """Remove comments, PIs and tags nested in ``text_elements`` from a well-formed record, keeping all element text."""
    start_tag_suffix = rf"(?=[\s>]){TAG_REMAINDER_PATTERN}(?<!/>)"
    other_markup = rf"[^<]++|{CDATA}|<(?!/\1\s*+>)"
    same_name_child = rf"<\1{start_tag_suffix}(?:{other_markup})*+</\1\s*+>"
    element = rf"<({_alternation_pattern(text_elements)}){start_tag_suffix}(?:{same_name_child}|{other_markup})*+</\1\s*+>"
    without_comments = regexp_replace(
        xml, f"(?s)({CDATA})|{COMMENT_OR_PI_PATTERN}", "$1"
    )
    parts = regexp_extract_all(
        without_comments,
        lit(f"(?s){element}|{CDATA}|<{TAG_REMAINDER_PATTERN}|[^<]++"),
        0,
    )
    inner_tags = rf"(?s)({CDATA}|\A<{TAG_REMAINDER_PATTERN}|</[^>]*+>\z)|<{TAG_REMAINDER_PATTERN}"
    return array_join(
        transform(parts, lambda part: regexp_replace(part, inner_tags, "$1")), ""
    )


def _alternation_pattern(names: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(names))) or "(?!)"
