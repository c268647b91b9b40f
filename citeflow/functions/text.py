"""Column expressions for text normalization, matching and tokenization."""

import functools
import json
import operator
import re
import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    try_element_at,
    when,
)

ColumnOrName = Column | str

# Maps accented lowercase Latin letters to their base letters.
_BASE_LETTERS = {
    letter: base[1].lower()
    for letter in map(chr, range(0xC0, 0x250))
    if (base := re.match(r"LATIN SMALL LETTER (\w) WITH ", unicodedata.name(letter)))
}


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def fold(text: ColumnOrName) -> Column:
    """Trim and lowercase a name or term for comparison, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def normalize_or_unknown(text: ColumnOrName) -> Column:
    """Normalize text for use as a report label, defaulting to ``unknown`` if it is null or blank."""
    return coalesce(fold(text), lit("unknown"))


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract the first regex match or one of its capture groups, returning null if there is no match.

    Avoids ``regexp_substr`` and ``nullif`` because their extra projection prevents nested column pruning.
    """
    return when(as_column(text).rlike(pattern), regexp_extract(text, pattern, group))


def remove_non_ascii(text: ColumnOrName) -> Column:
    """Remove all characters above U+007F without transliterating them."""
    return regexp_replace(text, r"[^\x00-\x7F]+", "")


def lower_and_strip_accents(text: ColumnOrName) -> Column:
    """Lowercase text and replace accented Latin letters with their base letters."""
    translated = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def concat_non_null(separator: str, *parts: ColumnOrName) -> Column:
    """Concatenate the non-null parts with ``separator``, returning null if all parts are null."""
    any_non_null = functools.reduce(
        operator.or_, (as_column(part).isNotNull() for part in parts)
    )
    return when(any_non_null, concat_ws(separator, *parts))


def recode(key: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up ``key`` in a constant mapping, returning null if it is not found."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string,string>"), key
    )


def whole_word_pattern(term: ColumnOrName) -> Column:
    """Build a regex that matches ``term`` literally in lowercase text, with no adjacent ASCII letter or digit."""
    escaped = regexp_replace(term, r"\p{Punct}", r"\\$0")
    return concat(lit("(?<![a-z0-9])"), escaped, lit("(?![a-z0-9])"))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving order. Each word starts with a Unicode letter."""
    return regexp_extract_all(lower(text), lit(r"\p{L}[\p{L}\p{N}]*"), 0)
