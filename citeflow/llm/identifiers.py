"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping; those that fail validation are dropped. Runs in linear time.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")
# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Identifier(NamedTuple):
    """A match with code point offsets (``end`` exclusive). ``entity`` is the identifier's normalised form."""

    kind: str
    start: int
    end: int
    entity: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return identifiers sorted by start offset, then in ``IDENTIFIER_KINDS`` order. Different kinds may overlap."""
    identifiers = [
        *_find_emails(text),
        *_find_valid_matches("ip", _IP_PATTERN, _parse_ip_address, text),
        *_find_valid_matches("card", _CARD_PATTERN, _parse_card_number, text),
        *_find_valid_matches("phone", _PHONE_PATTERN, _parse_phone_number, text),
    ]
    return sorted(identifiers, key=lambda identifier: identifier.start)


def _find_emails(text: str) -> Iterator[Identifier]:
    # Scan backwards from each domain to avoid trying every position in a long run of letters as a local part.
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Identifier(
                "email", start, cursor, f"email:{text[start:cursor].lower()}"
            )


def _find_valid_matches(
    kind: str, pattern: re.Pattern, parse: Callable[[str], str | None], text: str
) -> Iterator[Identifier]:
    for match in pattern.finditer(text):
        if value := parse(match[0]):
            yield Identifier(kind, *match.span(), f"{kind}:{value}")


def _parse_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = "".join(filter(str.isdigit, match))
    if not 12 <= len(digits) <= 19:
        return None
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return digits if luhn_sum % 10 == 0 else None


def _parse_phone_number(match: str) -> str | None:
    digits = "".join(filter(str.isdigit, match))
    return digits if 9 <= len(digits) <= 15 else None
