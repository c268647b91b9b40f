"""Format HTML list item markers: bullets, numbers and letters."""

import string
from dataclasses import dataclass

# Maps HTML ``type`` attribute values to CSS counter styles.
STYLE_BY_TYPE = {
    "1": "decimal",
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
BULLET_STYLE = "disc"

_ORDERED_STYLE_PREFIXES = ("decimal", "lower-", "upper-")
# Roman numerals by descending value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
_MAX_ROMAN = 3999


@dataclass
class ListCounter:
    """Numbering state for a list: its counter style, next item number and increment."""

    style: str = BULLET_STYLE
    number: int = 1
    step: int = 1


def format_marker(style: str, number: int) -> str:
    """Format a list item marker, falling back to decimal if the style cannot represent the number."""
    if not style.startswith(_ORDERED_STYLE_PREFIXES):
        return "" if style == "none" else "* "
    label = str(number)
    if style.endswith(("-alpha", "-latin")) and number > 0:
        label = _to_alpha(number)
    elif style.endswith("-roman") and 0 < number <= _MAX_ROMAN:
        label = _to_roman(number)
    return f"{label.upper() if style.startswith('upper-') else label}. "


def _to_alpha(number: int) -> str:
    quotient, remainder = divmod(number - 1, len(string.ascii_lowercase))
    return (_to_alpha(quotient) if quotient else "") + string.ascii_lowercase[remainder]


def _to_roman(number: int) -> str:
    label = ""
    for numeral, value in _ROMAN_NUMERALS.items():
        count, number = divmod(number, value)
        label += numeral * count
    return label
