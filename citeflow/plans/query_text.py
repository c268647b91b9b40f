"""The notation of free-form queries, such as ``(aspirin[ti] OR "Stroke"[mh]) AND 2016:2018[pdat]``.

``AND`` (also ``&`` or nothing), ``OR`` and ``NOT`` apply from left to right unless parentheses say otherwise. A tag
applies to the quoted phrase or the whole run of words before it, except that a date tag takes only the last word. Each
word or phrase without a tag is a term of its own, which may occur in any field or name a heading.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from citeflow.functions.dates import parse_bound_range

SUBJECT = "subject"
EXACT_SUBJECT = "exact_subject"
_DATE_FIELDS = ("date",)
_DEFAULT_FIELDS = ("title", "abstract", "headings", "keywords")

# Fields searched by each tag. A subject expands to its narrower headings; the other fields use word matching.
STANDARD_TAGS = {
    "mh": (SUBJECT,),
    "mesh": (SUBJECT,),
    "ti": ("title",),
    "ab": ("abstract",),
    "au": ("authors",),
    "pdat": _DATE_FIELDS,
}
ALL_TAGS = STANDARD_TAGS | {
    "all": _DEFAULT_FIELDS,
    "tiab": ("title", "abstract"),
    "ot": ("keywords",),
    "ta": ("journal",),
    "mh:noexp": (EXACT_SUBJECT,),
    "dp": _DATE_FIELDS,
}

_OPERATORS = {"AND": "AND", "&": "AND", "OR": "OR", "NOT": "NOT"}
_TOKEN_PATTERN = re.compile(
    r'"(?P<phrase>[^"]*)"|\[(?P<tag>[^\]]*)\]|(?P<word>[^()\[\]" \t\r\n]+)|(?P<mark>[^ \t\r\n])'
)

Tags = Mapping[str, tuple[str, ...]]


class Term(NamedTuple):
    """A trimmed, lowercased phrase to match in any of the given fields."""

    phrase: str
    fields: tuple[str, ...]


class DateRange(NamedTuple):
    """Inclusive bounds of the publication date, as ``yyyyMMdd`` integers."""

    first_day: int
    last_day: int


# A query in postfix order: each operator, ``AND``, ``OR`` or ``NOT``, follows its two operands.
Query = list[Term | DateRange | str]


def parse_query(text: str | None, tags: Tags = ALL_TAGS) -> Query:
    """Parse a query string into postfix order, raising ``ValueError`` if it is invalid."""
    # The stack has one entry per nesting level: the operator, if any, awaiting its right operand.
    query = []
    operator_stack = [None]
    has_operand = False
    for token in _tokenize_query(text or "", tags):
        if token in ("AND", "OR", "NOT", ")"):
            if not has_operand:
                raise ValueError(f"a search term is missing before {token}")
        elif has_operand:
            operator_stack[-1] = "AND"
        if token == "(":
            operator_stack.append(None)
        elif token == ")":
            operator_stack.pop()
            if not operator_stack:
                raise ValueError("a parenthesis is not opened")
        elif isinstance(token, str):
            operator_stack[-1] = token
        else:
            query.append(token)
        has_operand = token == ")" or not isinstance(token, str)
        if has_operand and operator_stack[-1]:
            query.append(operator_stack[-1])
    if len(operator_stack) > 1 or not has_operand:
        raise ValueError(
            "a parenthesis is not closed"
            if has_operand
            else "a search term is missing at the end"
        )
    return query


def extract_positive_terms(query: Query) -> tuple[set[Term], bool]:
    """Return the non-negated terms, which determine relevance, and whether every hit must match at least one."""
    operands = []
    for token in query:
        if not isinstance(token, str):
            operands.append(
                ({token}, True) if isinstance(token, Term) else (set(), False)
            )
            continue
        (right_terms, right_requires_term), (left_terms, left_requires_term) = (
            operands.pop(),
            operands[-1],
        )
        if token != "NOT":
            operands[-1] = left_terms | right_terms, (any if token == "AND" else all)(
                (left_requires_term, right_requires_term)
            )
    return operands[0]


def _tokenize_query(text: str, tags: Tags) -> Iterator[Term | DateRange | str]:
    """Yield the terms, date ranges, operators and parentheses in a query string."""
    tokens = [
        (match.lastgroup, match[match.lastgroup])
        for match in _TOKEN_PATTERN.finditer(text)
    ]
    pending_tokens, previous_kind = [], None
    for kind, token in [*tokens, ("end", "")]:
        if kind == "word" and token in _OPERATORS:
            kind = "operator"
        if kind == "tag":
            yield from _parse_tagged_terms(
                pending_tokens, token.strip(" ").lower(), tags
            )
            pending_tokens = []
        elif (previous_kind, kind) != ("word", "word"):
            yield from map(_build_term, pending_tokens)
            pending_tokens = []
        if kind in ("word", "phrase"):
            pending_tokens.append(token)
        elif kind == "mark" and token not in "()":
            raise ValueError(f"the {token} has no partner")
        elif kind in ("operator", "mark"):
            yield _OPERATORS.get(token, token)
        previous_kind = kind


def _parse_tagged_terms(
    tokens: list[str], tag: str, tags: Tags
) -> list[Term | DateRange]:
    if tag not in tags:
        raise ValueError(f"unknown tag [{tag}]; expected one of {', '.join(tags)}")
    if not tokens:
        raise ValueError(f"the tag [{tag}] follows no term")
    if tags[tag] != _DATE_FIELDS:
        return [_build_term(" ".join(tokens), tags[tag])]
    start, colon, end = tokens[-1].strip(" ").partition(":")
    bounds = parse_bound_range(start)[0], parse_bound_range(end if colon else start)[1]
    return [
        *map(_build_term, tokens[:-1]),
        DateRange(
            *(bound.year * 10_000 + bound.month * 100 + bound.day for bound in bounds)
        ),
    ]


def _build_term(
    text: str, fields: tuple[str, ...] = (*_DEFAULT_FIELDS, SUBJECT)
) -> Term:
    if not (phrase := text.strip(" ").lower()):
        raise ValueError("a phrase is empty")
    return Term(phrase, fields)
