"""Parse possibly malformed HTML into an element tree, inferring omitted tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements beyond this depth become siblings of their parent. No text is lost.
MAX_DEPTH = 200

# Element categories from the HTML standard.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    (
        "address",
        "article",
        "aside",
        "blockquote",
        "center",
        "dd",
        "details",
        "dialog",
        "div",
        "dl",
    ),
    (
        "dt",
        "fieldset",
        "figcaption",
        "figure",
        "footer",
        "form",
        "header",
        "hgroup",
        "hr",
    ),
    (
        "legend",
        "li",
        "listing",
        "main",
        "nav",
        "p",
        "pre",
        "search",
        "section",
        "summary",
    ),
    ("table", "xmp"),
)
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "frame",
    "hr",
    "img",
    "input",
    "link",
    "meta",
}
_VOID_TAGS |= {"param", "source", "track", "wbr"}
_RAW_TEXT_TAGS = {"iframe", "noembed", "noframes", "noscript", "script", "style", "xmp"}
_ESCAPABLE_TEXT_TAGS = {"textarea", "title"}
_TABLE_STRUCTURE_TAGS = {"table", "tr", *ROW_GROUP_TAGS}
_TABLE_PART_TAGS = {"caption", "tr", *CELL_TAGS, *ROW_GROUP_TAGS}
_SCOPE_TAGS = {"button", "caption", "object", "table", "template", *CELL_TAGS}
_NON_INLINE_TAGS = BLOCK_TAGS | _SCOPE_TAGS
_IMPLIED_TAGS = {"body", "colgroup", "head", "html"}

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _NON_INLINE_TAGS),
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    "option": ({"option"}, {"select", *_SCOPE_TAGS}),
    "optgroup": ({"optgroup", "option"}, {"select", *_SCOPE_TAGS}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl", *_SCOPE_TAGS})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, {"ruby", *_SCOPE_TAGS})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _NON_INLINE_TAGS)),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(/)?([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_NUMERIC_REFERENCE_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*|&#0++")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its tag, attributes and children (elements or decoded text)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


def parse_html(markup: str) -> Element:
    """Parse a page or fragment and return its body. Accepts any string and runs in linear time."""
    builder, position = _TreeBuilder(), 0
    markup = markup.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
    while token := _MARKUP_PATTERN.search(markup, position):
        if token.start() > position:
            builder.add(_decode_entities(markup[position : token.start()]))
        position = token.end()
        closing_slash, tag, attributes = token.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            tag = tag.lower()
            builder.start(tag, _parse_attributes(attributes), attributes.endswith("/"))
            if (
                tag in _RAW_TEXT_TAGS or tag in _ESCAPABLE_TEXT_TAGS
            ) and builder.current.tag == tag:
                end_tag_pattern = re.compile(
                    rf"</{tag}(?=[\s/>])|\Z", re.ASCII | re.IGNORECASE
                )
                position = end_tag_pattern.search(markup, position).start()
                content = markup[token.end() : position]
                builder.add(
                    content if tag in _RAW_TEXT_TAGS else _decode_entities(content)
                )
    if position < len(markup):
        builder.add(_decode_entities(markup[position:]))
    return builder.body


def _decode_entities(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated first because Python rejects integers with thousands of digits.
    """
    if "&#" in text:
        text = _NUMERIC_REFERENCE_PATTERN.sub(lambda match: f"&#{match[1] or 0}", text)
    return unescape(text)


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(source)) if source else ()
    return {
        name.lower(): _decode_entities("".join(values)) for name, *values in matches
    }


class _TreeBuilder:
    """Builds the element tree using a stack of open elements."""

    def __init__(self) -> None:
        self.body = Element("body")
        self._stack = [self.body]
        self._open: Counter[str] = Counter()

    @property
    def current(self) -> Element:
        return self._stack[-1]

    def add(self, node: Element | str) -> None:
        """Append a node, moving table content outside any cell to before the table."""
        is_table_part = isinstance(node, Element) and node.tag in _TABLE_PART_TAGS
        if self.current.tag not in _TABLE_STRUCTURE_TAGS or is_table_part:
            self.current.children.append(node)
        elif not (isinstance(node, str) and node.isspace()):
            self._stack[self._find({"table"}, ()) - 1].children.insert(-1, node)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if (
            tag in _IMPLIED_TAGS
            or tag in _TABLE_PART_TAGS
            and not self._make_room_in_table(tag)
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag == "table" and self.current.tag in _TABLE_STRUCTURE_TAGS:
            self._close({"table"}, ())
        at_max_depth = len(self._stack) >= MAX_DEPTH
        element = Element("div" if at_max_depth and tag == "table" else tag, attributes)
        if (
            at_max_depth
            and self.current.tag not in _TABLE_STRUCTURE_TAGS | _TABLE_PART_TAGS
        ):
            self._truncate(len(self._stack) - 1)
        self.add(element)
        is_foreign = (
            tag in ("math", "svg") or self._open.get("math") or self._open.get("svg")
        )
        if tag not in _VOID_TAGS and not (self_closing and is_foreign):
            self._stack.append(element)
            self._open[element.tag] += 1

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "table" or tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in BLOCK_TAGS or tag in _SCOPE_TAGS:
            if (
                not self._close(
                    HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS
                )
                and tag == "p"
            ):
                self.add(Element(tag))
        elif not self._close({tag}, _NON_INLINE_TAGS) and (
            depth := self._find({tag}, _SCOPE_TAGS)
        ):
            # Close the misnested inline element, but leave the blocks started inside it open.
            self._open[self._stack.pop(depth).tag] -= 1

    def _make_room_in_table(self, tag: str) -> bool:
        """Prepare for a table part by closing open elements and inserting implied parents.

        Returns whether a table is in scope.
        """
        if not (table_depth := self._find({"table"}, {"template"})):
            self.add(" ")
            return False
        if tag not in CELL_TAGS and tag != "tr":
            self._truncate(table_depth + 1)
        elif parent_depth := self._find(
            {"tr"} if tag in CELL_TAGS else ROW_GROUP_TAGS, {"table"}
        ):
            self._truncate(parent_depth + 1)
        else:
            self.start("tr" if tag in CELL_TAGS else "tbody", {})
        return True

    def _find(self, tags: Collection[str], boundary_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope.

        The search stops at the first element in ``boundary_tags``.
        """
        if any(map(self._open.get, tags)):
            for depth in range(len(self._stack) - 1, 0, -1):
                if self._stack[depth].tag in tags:
                    return depth
                if self._stack[depth].tag in boundary_tags:
                    break
        return 0

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        if depth := self._find(tags, boundary_tags):
            self._truncate(depth)
        return depth > 0

    def _truncate(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open[self._stack.pop().tag] -= 1
