"""Parse HTML into an element tree, inserting implied tags and marking hidden elements."""

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

from citeflow.llm.html_style import StyleSheet

# Tag names grouped by their role in the HTML standard's parsing rules and default stylesheet.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup hr li listing main nav p pre search section summary table xmp".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = frozenset("math svg".split())
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_TABLE_SCOPE_TAGS = frozenset("table template".split())
_SCOPE_TAGS = _TABLE_SCOPE_TAGS | CELL_TAGS | {"applet", "caption", "marquee", "object"}
_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}

# Elements nested deeper than this become siblings, as in browsers. This bounds the work per tag without losing text.
MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_DECLARATION_PATTERN = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([^\s;!]++)")


@dataclass(eq=False)
class Element:
    """An HTML element with its attributes, inline ``style`` declarations, and child elements and text nodes."""

    name: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list = field(default_factory=list)

    def __post_init__(self):
        self.style = dict(
            _DECLARATION_PATTERN.findall(self.attributes.get("style", "").lower())
        )
        self.is_hidden = (
            self.name in _HIDDEN_TAGS
            or self.style.get("display", "none" if "hidden" in self.attributes else "")
            == "none"
            or self.style.get("opacity") in ("0", "0.0", "0%")
            or (self.name == "dialog" and "open" not in self.attributes)
        )


def parse(html: str) -> Element:
    """Parse a page in a single pass and return its body with stylesheets applied. Accepts any input string."""
    builder = _TreeBuilder()
    stylesheet = StyleSheet()
    position = 0
    while tag := _MARKUP_PATTERN.search(html, position):
        builder.add_text(unescape(html[position : tag.start()]))
        name = (tag["name"] or "").lower()
        position = tag.end()
        if tag["closing"]:
            builder.end(name)
        elif name:
            builder.start(
                name,
                _parse_attributes(tag["attributes"]),
                tag["attributes"].endswith("/"),
            )
            if name in _RAW_TEXT_TAGS and builder.open[-1].name == name:
                end_tag = re.compile(
                    rf"</{name}[\s/>]|\Z", re.IGNORECASE | re.ASCII
                ).search(html, position)
                content = html[position : end_tag.start()]
                position = end_tag.start()
                builder.add_text(unescape(content) if name == "textarea" else content)
                if name == "style" and all(
                    element.name != "template" for element in builder.open
                ):
                    stylesheet.add(
                        content, builder.open[-1].attributes.get("media", "")
                    )
    builder.add_text(unescape(html[position:]))
    if stylesheet:
        _apply_stylesheet(builder.open[0], stylesheet)
    return builder.open[0]


def _apply_stylesheet(parent: Element, stylesheet: StyleSheet) -> None:
    for child in parent.children:
        if isinstance(child, Element) and not child.is_hidden:
            child.style = stylesheet.style_of(child.name, child.attributes, child.style)
            child.is_hidden = child.style.get("display") == "none"
            _apply_stylesheet(child, stylesheet)


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


class _TreeBuilder:
    """Build the tree with a stack of open elements. Head content is invisible, so all nodes go in the implied body."""

    def __init__(self):
        self.open = [Element("body")]

    def add_text(self, text: str) -> None:
        if text and not (
            self.open[-1].name in _TABLE_STRUCTURE_TAGS and text.isspace()
        ):
            self._insert(text)

    def start(self, name: str, attributes: dict[str, str], self_closing: bool) -> None:
        if name in ("html", "head", "body", "colgroup") or (
            name in _TABLE_PART_TAGS and not self._enter_table(name)
        ):
            return
        if name == "li":
            self._close({"li"}, _ITEM_SCOPE_TAGS)
        elif name in ("dd", "dt"):
            self._close({"dd", "dt"}, _ITEM_SCOPE_TAGS)
        elif name in ("option", "optgroup"):
            self._close({"option"}, _SCOPE_TAGS)
        elif name in ("rp", "rt"):
            self._close({"rp", "rt"}, _SCOPE_TAGS)
        elif name == "a":
            self.end("a")
        elif name == "table" and self.open[-1].name in _TABLE_STRUCTURE_TAGS:
            self.end("table")
        if name in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if name in HEADING_TAGS and self.open[-1].name in HEADING_TAGS:
            self.open.pop()
        is_empty = name in _VOID_TAGS or (
            self_closing
            and (name in _FOREIGN_TAGS or self._find(_FOREIGN_TAGS, _SCOPE_TAGS))
        )
        self._push(Element(name, attributes), stays_open=not is_empty)

    def end(self, name: str) -> None:
        if name == "br" or (name == "p" and not self._find({"p"}, _SCOPE_TAGS)):
            self._push(Element(name), stays_open=False)
        elif name == "template":
            self._close({name}, ())
        elif name == "table" or name in _TABLE_PART_TAGS:
            self._close({name}, _TABLE_SCOPE_TAGS)
        elif (
            name in BLOCK_TAGS
            or name in _HIDDEN_TAGS
            or name in _SCOPE_TAGS
            or name == "button"
        ):
            self._close(
                HEADING_TAGS if name in HEADING_TAGS else {name},
                _SCOPE_TAGS | LIST_TAGS if name == "li" else _SCOPE_TAGS,
            )
        elif (
            not self._close({name}, _SCOPE_TAGS | BLOCK_TAGS)
            and name in _FORMATTING_TAGS
        ):
            self._end_around_blocks(name)

    def _find(self, tag_names: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost matching open element, or 0 if none. The search stops at ``scope_tags``."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].name in tag_names:
                return depth
            if self.open[depth].name in scope_tags:
                break
        return 0

    def _close(self, tag_names: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._find(tag_names, scope_tags):
            del self.open[depth:]
        return depth > 0

    def _end_around_blocks(self, name: str) -> None:
        """Close a misnested formatting element such as ``b`` and reopen its blocks. Only needed if it is hidden."""
        depth = self._find({name}, _SCOPE_TAGS)
        if depth and self.open[depth].is_hidden:
            open_descendants = self.open[depth + 1 :]
            del self.open[depth:]
            for element in open_descendants:
                self._push(Element(element.name, element.attributes))

    def _enter_table(self, name: str) -> bool:
        """Close elements and open implied parents so a table part can be inserted. Return False if no table is open."""
        table_depth = self._find({"table"}, _TABLE_SCOPE_TAGS)
        if not table_depth:
            return False
        depth = table_depth + 1
        required_ancestors = {"tr": [ROW_GROUP_TAGS]}.get(
            name, [ROW_GROUP_TAGS, {"tr"}] if name in CELL_TAGS else []
        )
        for allowed_tags in required_ancestors:
            if len(self.open) <= depth or self.open[depth].name not in allowed_tags:
                del self.open[depth:]
                self._push(Element(min(allowed_tags)))
            depth += 1
        del self.open[depth:]
        return True

    def _push(self, element: Element, stays_open: bool = True) -> None:
        if (
            stays_open
            and len(self.open) >= MAX_DEPTH
            and element.name not in _TABLE_PART_TAGS
        ):
            closed_ancestors = self.open[MAX_DEPTH - 1 :]
            element.is_hidden |= any(
                ancestor.is_hidden for ancestor in closed_ancestors
            )
            del self.open[MAX_DEPTH - 1 :]
        if element.name in _TABLE_PART_TAGS:
            self.open[-1].children.append(element)
        else:
            self._insert(element)
        if stays_open:
            self.open.append(element)

    def _insert(self, node: Element | str) -> None:
        """Append a node to the current element. Misplaced content between table cells is attached to the table."""
        depth = (
            self._find({"table"}, ())
            if self.open[-1].name in _TABLE_STRUCTURE_TAGS
            else -1
        )
        self.open[depth].children.append(node)
