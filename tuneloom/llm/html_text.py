"""Render web pages as plain text, preserving the layout of blocks, lists and table columns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from tuneloom.llm.frames import add_columns_by_row, utf8
from tuneloom.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)

# Padding is capped so that one long cell cannot inflate every row. Cells are never truncated.
MAX_COLUMN_WIDTH = 60
MAX_PADDING = 240
COLUMN_GAP = 2

# Default styles from the HTML standard.
_NON_RENDERED_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "defs",
    "desc",
    "iframe",
    "metadata",
    "noembed",
}
_NON_RENDERED_TAGS |= {
    "noframes",
    "noscript",
    "rp",
    "script",
    "style",
    "template",
    "title",
    "video",
}
_PREFORMATTED_TAGS = {"listing", "pre", "textarea", "xmp"}
_LINE_BREAK_TAGS = {"caption", "option", "textarea", *BLOCK_TAGS}
_BLANK_LINE_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
    *HEADING_TAGS,
    *LIST_TAGS,
}
_INDENTED_TAGS = {"blockquote", "dd", "li"}

_WHITE_SPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
_INTEGER_PATTERN = re.compile(r"\s*([+-]?[0-9]{1,9})")
_MAX_SPAN = 100


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, as rendered by :func:`render_html`.

    Requires no shuffle. Null and empty pages produce an empty string, and long or malformed pages
    are rendered in full. Duplicate rows get identical text. An existing ``text`` column is
    overwritten. Empty input returns an empty DataFrame.
    """

    def render_page(markup: bytes) -> tuple[str]:
        return (render_html(markup.decode(errors="replace")),)

    return add_columns_by_row(pages, render_page, "text string", utf8(html_column))


def render_html(markup: str) -> str:
    """Return the visible text of an HTML page.

    Block elements start a new line, and paragraphs, headings, lists and tables are separated by
    blank lines. List items are prefixed with a dash or a number, and table cells are padded into
    columns. Comments, scripts and metadata are omitted, as is content hidden by the ``hidden``
    attribute, an inline style, or a closed ``dialog`` or ``details``. Style sheets are not applied.
    """
    return "\n".join(_render_lines(parse_html(markup), _Style()))


@dataclass(slots=True)
class _Style:
    """An element's computed style, derived from its own and its ancestors' tags and attributes."""

    display: str = "inline"
    visible: bool = True
    preformatted: bool = False
    numbering: _ListMarkers | None = None

    def of(self, element: Element) -> _Style:
        tag, attributes = element.tag, element.attributes
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        if tag in _NON_RENDERED_TAGS or "hidden" in attributes or is_closed_dialog:
            return _Style("none")
        inline_style = (
            _parse_inline_style(attributes["style"]) if "style" in attributes else {}
        )
        visibility = inline_style.get("visibility")
        white_space = inline_style.get("white-space")
        return _Style(
            inline_style.get("display")
            or ("block" if tag in _LINE_BREAK_TAGS else "inline"),
            visibility == "visible"
            or self.visible
            and visibility not in ("collapse", "hidden"),
            (
                white_space.startswith("pre")
                if white_space
                else self.preformatted or tag in _PREFORMATTED_TAGS
            ),
            _ListMarkers(element) if tag in LIST_TAGS else self.numbering,
        )


class _ListMarkers:
    """Generates the bullets or numbers for the items of one list."""

    def __init__(self, element: Element):
        self._ordered = element.tag == "ol"
        self._step = -1 if "reversed" in element.attributes else 1
        num_items = sum(
            getattr(child, "tag", None) == "li" for child in element.children
        )
        self._next = _get_int_attribute(
            element, "start", 1 if self._step > 0 else num_items
        )

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self._next)
        self._next = number + self._step
        return f"{number}. " if self._ordered else "- "


class _TextBuffer:
    """Accumulates output lines, deferring spaces and blank lines until more text is written."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._owes_space = self._owes_blank = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            first_line, *remaining_lines = text.split("\n")
            self._put(first_line)
            for line in remaining_lines:
                self.break_line()
                self._put(line)
        elif text := _WHITE_SPACE_PATTERN.sub(" ", text):
            self._owes_space |= text[0] == " "
            self._put(text.strip(" "))
            self._owes_space = text[-1] == " "

    def break_line(self) -> None:
        if self._pieces or self.lines and not self._owes_blank:
            self.lines.append("".join(self._pieces))
        self._pieces = []

    def end_block(self, add_blank_line: bool = False) -> None:
        if self._pieces:
            self.break_line()
        self._owes_blank |= add_blank_line

    def _put(self, text: str) -> None:
        if text:
            if self._owes_blank and self.lines and self.lines[-1]:
                self.lines.append("")
            self._pieces += [" ", text] if self._owes_space and self._pieces else [text]
            self._owes_space = self._owes_blank = False


def _parse_inline_style(style: str) -> dict[str, str]:
    declarations = (part.partition(":") for part in style.lower().split(";"))
    return {
        name.strip(): value.partition("!")[0].strip() for name, _, value in declarations
    }


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _render_lines(element: Element, style: _Style) -> list[str]:
    buffer = _TextBuffer()
    _render_children(element, style, buffer)
    buffer.end_block()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _render_children(element: Element, style: _Style, buffer: _TextBuffer) -> None:
    is_collapsed = element.tag == "details" and "open" not in element.attributes
    for child in element.children:
        if isinstance(child, str):
            if style.visible and not is_collapsed:
                buffer.write(child, style.preformatted)
        elif not is_collapsed or child.tag == "summary":
            _render_element(child, style, buffer)


def _render_element(
    element: Element, parent_style: _Style, buffer: _TextBuffer
) -> None:
    tag, style = element.tag, parent_style.of(element)
    if style.display == "none":
        return
    if tag == "br":
        buffer.break_line()
        return
    if style.display.startswith(("inline", "contents")) and tag != "table":
        _render_children(element, style, buffer)
        return

    add_blank_line = tag in _BLANK_LINE_TAGS and not (
        tag in LIST_TAGS and parent_style.numbering
    )
    buffer.end_block(add_blank_line)
    if tag == "table":
        buffer.write("\n".join(_render_table(element, style)), preformatted=True)
    elif tag in _INDENTED_TAGS:
        list_markers = parent_style.numbering or _ListMarkers(element)
        marker = list_markers.marker(element) if tag == "li" else "  "
        if lines := [
            line and " " * len(marker) + line for line in _render_lines(element, style)
        ]:
            buffer.write(marker + "\n".join(lines)[len(marker) :], preformatted=True)
    else:
        _render_children(element, style, buffer)
    buffer.end_block(add_blank_line)


@dataclass(slots=True)
class _Cell:
    first_column: int
    end_column: int
    lines: list[str]


def _iter_displayed_children(
    parent: Element, style: _Style
) -> Iterator[tuple[Element, _Style]]:
    for child in parent.children:
        if (
            isinstance(child, Element)
            and (child_style := style.of(child)).display != "none"
        ):
            yield child, child_style


def _render_table(table: Element, style: _Style) -> Iterator[str]:
    rows = []
    for child, child_style in _iter_displayed_children(table, style):
        if child.tag in ROW_GROUP_TAGS:
            rows += _place_cells(_iter_displayed_children(child, child_style))
        else:
            yield from _render_lines(child, child_style)

    cells = [cell for row in rows for cell in row]
    widths = [0] * max((cell.end_column for cell in cells), default=0)
    for cell in sorted(cells, key=lambda cell: cell.end_column - cell.first_column):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        available_width = sum(widths[cell.first_column : cell.end_column])
        widths[cell.end_column - 1] += max(0, required_width - available_width)
    column_offsets = [0, *accumulate(widths)]

    for row in rows:
        line_index = 0
        while row := [cell for cell in row if len(cell.lines) > line_index]:
            parts, position = [], 0
            for cell in row:
                gap = max(
                    column_offsets[cell.first_column] - position,
                    COLUMN_GAP if parts else 0,
                )
                parts += [" " * min(gap, MAX_PADDING), cell.lines[line_index]]
                position += gap + _display_width(cell.lines[line_index])
            yield "".join(parts).rstrip(" ")
            line_index += 1


def _place_cells(rows: Iterable[tuple[Element, _Style]]) -> list[list[_Cell]]:
    """Assign a row group's non-empty cells to columns, accounting for rowspan and colspan."""
    placed_rows, spans = [], {}
    for row_index, (row, row_style) in enumerate(rows):
        placed_rows.append([])
        column = 0
        for cell, style in _iter_displayed_children(row, row_style):
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            end_column = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_SPAN
            )
            rowspan = min(_get_int_attribute(cell, "rowspan", 1), _MAX_SPAN)
            spans[column] = row_index + rowspan, end_column
            if lines := _render_lines(cell, style):
                placed_rows[-1].append(_Cell(column, end_column, lines))
            column = end_column
    return placed_rows


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii() or max(text) < "\u0300":
        return len(text)
    num_wide = sum(unicodedata.east_asian_width(char) in "WF" for char in text)
    return len(text) + num_wide - sum(unicodedata.combining(char) > 0 for char in text)
