"""Extract visible text from HTML, preserving paragraph, list and table layout."""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from ordermill.llm.html_style import PageStyles
from ordermill.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
)
from ordermill.llm.tasks import make_scalar_udf

# Tags that a browser's default stylesheet hides, separates, indents or treats as preformatted.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist desc iframe noembed noframes noscript rp script style template title
    video""".split()
)
_BLANK_LINE_TAGS = HEADINGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
_LINE_BREAK_TAGS = BLOCKS | {"caption", "option", "tr"}
_INDENTED_TAGS = frozenset(("blockquote", "dd"))
_PREFORMATTED_TAGS = frozenset(("pre", "textarea"))

_EXTRA_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")

# Roman numeral values in descending order.
_ROMAN_VALUES = (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1)
_ROMAN_SYMBOLS = "m cm d cd c xc l xl x ix v iv i".split()

_CELL_GAP = 2
# A wider cell shifts the rest of its own row instead of adding padding to all other rows.
_MAX_COLUMN_WIDTH = 60

# A generator-based layout task. It yields subtasks that must complete before it resumes.
_Work = Iterator["_Work"]


def with_visible_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add a column with each page's visible text, including menus and footers.

    Block elements start on a new line, and blank lines surround paragraphs, headings, lists and
    tables. List items get bullets or numbers, and table cells are padded to align. Scripts,
    comments, the title and collapsed `details` content are omitted, as is anything hidden by the
    `hidden` attribute, inline styles or the page's own tag, class and id CSS rules.

    Null input returns null, and a page with no visible text returns an empty string. Malformed
    markup never raises, and there is no limit on page length or nesting depth. Rows are processed
    independently: duplicates are kept, empty input yields no rows, and other columns pass through.
    """
    extract_text_udf = make_scalar_udf(
        pages.sparkSession, extract_visible_text, "string"
    )
    return pages.withColumn(text_column, extract_text_udf(make_valid_utf8(html_column)))


def extract_visible_text(html: str | None) -> str | None:
    """Render one HTML page as plain text."""
    if html is None:
        return None
    root = parse_html(html)
    styles = PageStyles(root)
    page = _LayoutBox(styles)
    _run_trampoline(page.fill(root, {"lineage": styles.body_lineage()}))
    return "\n".join(page.lines)


def _run_trampoline(task: _Work) -> None:
    """Run nested tasks on an explicit stack, since pages can exceed Python's recursion limit."""
    stack = [task]
    while stack:
        if (subtask := next(stack[-1], None)) is None:
            stack.pop()
        else:
            stack.append(subtask)


@dataclass
class _ListNumbering:
    """Numbering state for an ordered list."""

    number: int
    step: int
    kind: str | None

    def marker(self, item: Element) -> str:
        number = _get_int_attribute(item, "value", self.number)
        self.number = number + self.step
        return f"{_format_list_number(number, self.kind)}. "


class _LayoutBox:
    """Accumulates the rendered lines of a page, list item, indented block or table cell."""

    def __init__(self, styles: PageStyles):
        self._styles = styles
        self.lines, self._line = [], []
        self._wants_blank = self._ends_in_space = False
        self._numbering = None

    def fill(self, element: Element, style: dict) -> _Work:
        yield self._add_children(element, style)
        self._end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()

    def _add_children(self, element: Element, style: dict) -> _Work:
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if not is_collapsed or getattr(child, "tag", None) == "summary":
                yield self._add(child, style)

    def _add(self, node: Element | str, parent_style: dict) -> _Work:
        if isinstance(node, str):
            self._add_text(node, parent_style)
        elif (style := self._style(node, parent_style)) is None:
            return
        elif node.tag == "br":
            self._end_line(even_if_empty=True)
        elif not _is_block(node, style):
            yield self._add_children(node, style)
        else:
            needs_blank_line = node.tag in _BLANK_LINE_TAGS or (
                node.tag in LISTS and "in-item" not in style
            )
            self._end_block(needs_blank_line)
            yield self._add_block(node, style)
            self._end_block(needs_blank_line)

    def _add_block(self, element: Element, style: dict) -> _Work:
        if element.tag == "table":
            rows = []
            yield self._gather_rows(element, style, rows)
            self._end_line()
            self._add_lines(_format_table(rows))
        elif element.tag == "li":
            marker = self._numbering.marker(element) if self._numbering else "- "
            yield self._add_box(element, {**style, "in-item": "yes"}, marker)
        elif element.tag in _INDENTED_TAGS:
            yield self._add_box(element, style, "  ")
        elif element.tag in LISTS:
            outer_numbering, self._numbering = self._numbering, self._numbering_of(
                element, style
            )
            yield self._add_children(element, style)
            self._numbering = outer_numbering
        else:
            yield self._add_children(element, style)

    def _numbering_of(self, element: Element, style: dict) -> _ListNumbering | None:
        if element.tag != "ol":
            return None
        start = step = 1
        if "reversed" in element.attributes:
            items = (
                child
                for child in element.children
                if getattr(child, "tag", None) == "li"
            )
            start = sum(self._style(item, style) is not None for item in items)
            step = -1
        return _ListNumbering(
            _get_int_attribute(element, "start", start),
            step,
            element.attributes.get("type"),
        )

    def _gather_rows(
        self, element: Element, parent_style: dict, rows: list[list]
    ) -> _Work:
        """Append each row's cells to `rows`. As in browsers, other content precedes the table."""
        cells = []
        for child in element.children:
            if isinstance(child, str) or child.tag not in CELLS | ROW_GROUPS | {
                "form",
                "tr",
            }:
                yield self._add(child, parent_style)
            elif (style := self._style(child, parent_style)) is None:
                continue
            elif child.tag in CELLS:
                spans = (
                    max(_get_int_attribute(child, name, 1), 1)
                    for name in ("colspan", "rowspan")
                )
                cell = _LayoutBox(self._styles)
                yield cell.fill(child, style)
                cells.append((cell.lines, *spans))
            else:
                yield self._gather_rows(child, style, rows)
        if cells:
            rows.append(cells)

    def _add_box(self, element: Element, style: dict, marker: str) -> _Work:
        box = _LayoutBox(self._styles)
        yield box.fill(element, style)
        self._add_lines(box.lines, marker)

    def _style(self, element: Element, parent_style: dict) -> dict | None:
        """Return an element's computed style, or None if it isn't displayed."""
        tag, attributes = element.tag, element.attributes
        match_state = self._styles.lineage(element, parent_style["lineage"])
        style = {**parent_style, "display": None, "lineage": match_state}
        if tag in _PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        style |= self._styles.properties(element, match_state)
        return None if tag in _HIDDEN_TAGS or style["display"] == "none" else style

    def _add_text(self, text: str, style: dict) -> None:
        whitespace_mode = style.get("white-space")
        if style.get("visibility") in ("hidden", "collapse"):
            self._add_collapsed(" ")
        elif whitespace_mode in ("pre", "pre-line", "pre-wrap", "break-spaces"):
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self._end_line(even_if_empty=True)
                if whitespace_mode == "pre-line":
                    self._add_collapsed(line)
                else:
                    self._line.append(line)
                    self._ends_in_space = False
        else:
            self._add_collapsed(text)

    def _add_collapsed(self, text: str) -> None:
        text = _EXTRA_SPACE.sub(" ", text)
        if self._ends_in_space or not self._line:
            text = text.removeprefix(" ")
        if text:
            self._line.append(text)
            self._ends_in_space = text.endswith(" ")

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        if not lines:
            return
        if self._wants_blank and self.lines and self.lines[-1]:
            self.lines.append("")
        indent, self._wants_blank = " " * len(marker), False
        self.lines.append((marker + lines[0]).rstrip())
        self.lines += (
            [line and indent + line for line in lines[1:]] if indent else lines[1:]
        )

    def _end_line(self, even_if_empty: bool = False) -> None:
        line = "".join(self._line).replace("\xa0", " ").rstrip()
        if line or (even_if_empty and self.lines):
            self._add_lines([line])
        self._line = []

    def _end_block(self, needs_blank_line: bool) -> None:
        self._end_line()
        self._wants_blank |= needs_blank_line


def _is_block(element: Element, style: dict) -> bool:
    if style["display"] is None:
        return element.tag in _LINE_BREAK_TAGS or element.tag in CELLS
    return not style["display"].startswith(("inline", "contents"))


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    value = (element.attributes.get(attribute) or "").strip()
    return int(value) if re.fullmatch(r"-?[0-9]{1,9}", value) else default


def _format_list_number(number: int, list_type: str | None) -> str:
    """Format a number as letters or Roman numerals per `list_type`, falling back to decimal."""
    label = ""
    if list_type in ("a", "A") and number > 0:
        while number:
            number, letter_index = divmod(number - 1, 26)
            label = chr(ord("a") + letter_index) + label
    elif list_type in ("i", "I") and 0 < number < 4000:
        for value, symbol in zip(_ROMAN_VALUES, _ROMAN_SYMBOLS):
            count, number = divmod(number, value)
            label += symbol * count
    else:
        return str(number)
    return label.upper() if list_type.isupper() else label


def _format_table(rows: list[list]) -> list[str]:
    """Render rows of (lines, colspan, rowspan) cells as aligned lines of text."""
    # A single cell needs no alignment, so skip measuring wrapper tables.
    if len(rows) == 1 and len(rows[0]) == 1:
        lines, _, _ = rows[0][0]
        return lines

    grid, occupied = [], {}
    for row_index, cells in enumerate(rows):
        column, row = 0, []
        for lines, colspan, rowspan in cells:
            while occupied.get(column, (0, 0))[0] > row_index:
                column = occupied[column][1]
            occupied[column] = row_index + rowspan, column + colspan
            row.append((column, column + colspan, lines))
            column += colspan
        grid.append(row)

    # A column's offset is the rightmost edge of the cells that end before it.
    offsets, max_offset = Counter(), 0
    for start, stop, lines in sorted(
        (cell for row in grid for cell in row), key=lambda c: c[1]
    ):
        width = (
            min(max(map(_display_width, lines)), _MAX_COLUMN_WIDTH) + _CELL_GAP
            if lines
            else 0
        )
        offsets[stop] = max_offset = max(max_offset, offsets[start] + width)

    return [
        _format_table_line([offsets[start] for start, _, _ in row], texts)
        for row in grid
        for texts in zip_longest(*(lines for _, _, lines in row), fillvalue="")
    ]


def _format_table_line(offsets: list[int], texts: tuple[str, ...]) -> str:
    parts, line_width = [], 0
    for offset, text in zip(offsets, texts):
        if text:
            padding = max(offset - line_width, _CELL_GAP if parts else 0)
            parts.append(" " * padding + text)
            line_width += padding + _display_width(text)
    return "".join(parts)


def _display_width(text: str) -> int:
    """Return the width of the text in monospace columns."""
    if text.isascii():
        return len(text)
    base_characters = (
        character for character in text if not unicodedata.combining(character)
    )
    return sum(
        2 if unicodedata.east_asian_width(c) in ("W", "F") else 1
        for c in base_characters
    )
