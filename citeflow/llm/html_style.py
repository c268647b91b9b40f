"""Resolve element visibility and layout from a page's embedded style sheets.

Compound selectors (tag, classes and id) are matched and cascade by importance, specificity and source order. Any other
rule is conditional: it depends on the device, other elements or user interaction. Conditional rules never hide an
element, but they preserve any element they might show, so text is only dropped if it is definitely hidden.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# CSS values that hide an element, by property.
_HIDDEN_STYLE_VALUES = {"display": {"none"}, "visibility": {"hidden", "collapse"}}
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space|text-align|list-style(?:-type)?)\s*+:"
    r"\s*+([^\s;!]++)[^;!]*+(!\s*+important)?"
)
_COMMENT_OR_STRING_PATTERN = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"|'[^'\n]*+'|<!--|-->""", re.DOTALL
)
_UP_TO_BRACE_PATTERN = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMPOUND_SELECTOR_PATTERN = re.compile(r"(\*|[\w-]*+)((?:[.#][\w-]++)*+)")
_CLASS_OR_ID_PATTERN = re.compile(r"[.#][\w-]++")
_SELECTOR_ARGS_PATTERN = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_COMBINATOR_PATTERN = re.compile(r"[\s>+~]")


class _Declaration(NamedTuple):
    """A CSS declaration ordered by cascade precedence: for a given property, the greater tuple wins."""

    is_important: bool
    specificity: tuple[int, int, int]
    order: int
    value: str


class StyleSheet:
    """A page's CSS rules, each indexed by one of its simple selectors (tag, ``.class`` or ``#id``)."""

    def __init__(self):
        self._certain = defaultdict(lambda: defaultdict(dict))
        self._may_show = defaultdict(lambda: defaultdict(set))
        self._count = 0
        self._winners: dict[frozenset[str], dict[str, _Declaration]] = {}

    def __bool__(self) -> bool:
        return bool(self._certain)

    def add(self, css: str, media: str = "") -> None:
        """Parse and index the rules of a ``style`` element with the given ``media`` attribute."""
        for selectors, body, is_nested in _parse_rules(css):
            is_conditional = is_nested or media.strip().lower() not in (
                "",
                "all",
                "screen",
            )
            declarations = {
                (name, bool(important)): value
                for name, value, important in _DECLARATION_PATTERN.findall(body.lower())
            }
            for selector in selectors.split(",") if declarations else ():
                self._file(selector.strip(), declarations, is_conditional)

    def style_of(
        self, tag: str, attributes: Mapping[str, str], inline: dict[str, str]
    ) -> dict[str, str]:
        """Resolve an element's style. Only ``!important`` declarations override its ``inline`` declarations."""
        classes = (
            f".{class_name}" for class_name in attributes.get("class", "").split()
        )
        simple_selectors = frozenset(
            ["*", tag, f"#{attributes.get('id', '')}", *classes]
        )
        if simple_selectors not in self._winners:
            self._winners[simple_selectors] = self._cascade(simple_selectors)
        cascaded = self._winners[simple_selectors].items()
        return inline | {
            name: decl.value
            for name, decl in cascaded
            if decl.is_important or name not in inline
        }

    def _file(
        self,
        selector: str,
        declarations: dict[tuple[str, bool], str],
        is_conditional: bool,
    ) -> None:
        is_conditional |= not (
            selector and _COMPOUND_SELECTOR_PATTERN.fullmatch(selector)
        )
        subject = _COMBINATOR_PATTERN.split(_SELECTOR_ARGS_PATTERN.sub("", selector))[
            -1
        ]
        # Escaped identifiers are not parsed, so assume they could match any element.
        tag, qualifiers = _COMPOUND_SELECTOR_PATTERN.match(
            "" if "\\" in subject else subject
        ).groups()
        classes_and_ids = _CLASS_OR_ID_PATTERN.findall(qualifiers)
        simple_selectors = frozenset([tag.lower() or "*", *classes_and_ids])
        index_key = classes_and_ids[-1] if classes_and_ids else min(simple_selectors)
        specificity = (
            qualifiers.count("#"),
            qualifiers.count("."),
            int(tag not in ("", "*")),
        )
        self._count += 1
        for (name, is_important), value in declarations.items():
            if not is_conditional:
                existing = self._certain[index_key][simple_selectors]
                declaration = _Declaration(
                    is_important, specificity, self._count, value
                )
                existing[name] = max(existing.get(name, declaration), declaration)
            elif (
                name in _HIDDEN_STYLE_VALUES and value not in _HIDDEN_STYLE_VALUES[name]
            ):
                self._may_show[index_key][simple_selectors].add(name)

    def _cascade(self, simple_selectors: frozenset[str]) -> dict[str, _Declaration]:
        cascaded = {}
        for declarations in _find_matching_rules(self._certain, simple_selectors):
            for name, declaration in declarations.items():
                cascaded[name] = max(cascaded.get(name, declaration), declaration)
        maybe_visible = set().union(
            *_find_matching_rules(self._may_show, simple_selectors)
        )
        return {
            name: decl
            for name, decl in cascaded.items()
            if not (name in maybe_visible and decl.value in _HIDDEN_STYLE_VALUES[name])
        }


def _find_matching_rules(
    index: Mapping[str, Mapping], simple_selectors: frozenset[str]
) -> Iterator:
    return (
        entry
        for key in simple_selectors
        for required, entry in index.get(key, {}).items()
        if required <= simple_selectors
    )


def _parse_rules(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield each rule's selectors, its body, and whether it is nested in another block, such as a media query."""
    preludes = []
    for text, brace in _UP_TO_BRACE_PATTERN.findall(
        _COMMENT_OR_STRING_PATTERN.sub("", css)
    ):
        if brace == "{":
            preludes.append(text.rpartition(";")[2].strip())
        elif preludes and not (selectors := preludes.pop()).startswith("@"):
            yield selectors, text, bool(preludes)
