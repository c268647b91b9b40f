"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import hashlib
import itertools
import re
import string

import xxhash

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def passes_luhn(digits):
    doubled = [
        int(digit) * (2 if position % 2 else 1)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def find_identifier_spans(text):
    checks = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in checks.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_contamination(texts, items, window_words=13):
    """Yield the word count, matched word positions and matching benchmark item IDs for each text."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
            )
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_ngram.setdefault(
                words[start : start + window_words], set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        hit_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        yield len(words), sorted(hit_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def simhash(text, shingle_words=3):
    """Return the SimHash fingerprint of the text as an unsigned 64-bit integer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(words[start : start + shingle_words]).encode(), 42
        )
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in bit_columns),
        2,
    )


def cluster_fingerprints(fingerprints, max_distance=2):
    """Given fingerprints keyed by document ID, map each ID to the minimum ID in its connected component."""
    component_ids = {doc_id: doc_id for doc_id in fingerprints}
    for (left_id, left_hash), (right_id, right_hash) in itertools.combinations(
        fingerprints.items(), 2
    ):
        if (left_hash ^ right_hash).bit_count() <= max_distance and component_ids[
            left_id
        ] != component_ids[right_id]:
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    return component_ids


def match_url_rule(url, rules):
    """Return the URL's host and path, the longest matching rule and that rule's verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(ASCII_LOWER), slash + path
    matching_rules = [
        (suffix + prefix, verdict)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )
