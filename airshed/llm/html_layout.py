"""Plain-text layout using nested boxes, each rendered only once regardless of nesting depth."""

import re
import textwrap
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

# Text with a column to its right wraps at WRAP_WIDTH. Only words over LONGEST_WORD are split.
WRAP_WIDTH, LONGEST_WORD = 80, 1000
COLUMN_GAP = 2

_WRAPPER = textwrap.TextWrapper(
    WRAP_WIDTH, break_long_words=False, break_on_hyphens=False
)
_NON_LATIN_CHAR = re.compile("[^\0-˿]")


class Box(NamedTuple):
    """Strings and child boxes at (row, column) offsets, ordered left to right within each row."""

    width: int
    height: int
    parts: Sequence[tuple[int, int, "Box | str"]]

    def after(self, marker: str) -> "Box":
        """Return the box indented by the width of ``marker``, which prefixes its first line."""
        return Box(
            len(marker) + self.width,
            self.height,
            [(0, 0, marker), (0, len(marker), self)],
        )

    def paint(self) -> str:
        lines = [[] for _ in range(self.height)]
        widths = [0] * self.height
        stack = [(0, 0, self)]
        while stack:
            row, column, content = stack.pop()
            if isinstance(content, str):
                lines[row] += [" " * (column - widths[row]), content]
                widths[row] = column + text_width(content)
            else:
                stack += [
                    (row + y, column + x, part)
                    for y, x, part in reversed(content.parts)
                ]
        return "\n".join(map("".join, lines))


class Cell(NamedTuple):
    """A box between two column borders; ``alignment`` is the fraction of padding on its left."""

    start: int
    end: int
    content: Box
    alignment: float


class FlowBuilder:
    """Builds a box, deferring line breaks and spaces until content follows so they collapse."""

    def __init__(self, wraps: bool = False):
        self.breaks, self.space = 0, False
        self._wraps = wraps
        self._parts = []
        self._run = []
        self._row = self._column = self._width = self._height = 0

    def separate(self, breaks: int) -> None:
        self.breaks = max(self.breaks, breaks)

    def put(self, text: str) -> None:
        if content := text.rstrip("\n"):
            self._lead_in()
            self._run.append(content)
        self.breaks += len(text) - len(content)

    def put_box(self, box: Box) -> None:
        if box.height:
            self._lead_in()
            self._place_run()
            self._place(box, box.width, box.height)

    def box(self) -> Box:
        self._place_run()
        return Box(self._width, self._height, self._parts)

    def _lead_in(self) -> None:
        if self._parts or self._run:
            self._run.append("\n" * self.breaks or " " * self.space)
        self.breaks, self.space = 0, False

    def _place_run(self) -> None:
        lines, self._run = "".join(self._run).replace("\xa0", " ").split("\n"), []
        for line_index, line in enumerate(_wrap_lines(lines) if self._wraps else lines):
            if line_index:
                self._row, self._column = self._row + bool(self._parts), 0
            if stripped := line.rstrip():
                self._place(stripped, text_width(stripped), 1)
            self._column += len(line) - len(stripped)

    def _place(self, content: Box | str, width: int, height: int) -> None:
        self._parts.append((self._row, self._column, content))
        self._row, self._column = self._row + height - 1, self._column + width
        self._width, self._height = max(self._width, self._column), self._row + 1


def layout_table(rows: Sequence[Sequence[Cell]]) -> Box:
    """Lay out a table, giving each column border the smallest offset that fits its cells."""
    cells = [cell for row in rows for cell in row if cell.content.height]
    spans = [(cell.end, cell.start, cell.content.width + COLUMN_GAP) for cell in cells]
    borders, offset = {}, 0
    for border, start, width in sorted(
        spans + [(cell.start, cell.start, 0) for cell in cells]
    ):
        borders[border] = offset = max(offset, borders.get(start, 0) + width)

    parts, top = [], 0
    for row in rows:
        for start, end, content, alignment in (
            cell for cell in row if cell.content.height
        ):
            width = min(
                borders[end] - borders[start] - COLUMN_GAP, LONGEST_WORD * (end - start)
            )
            indent = int(max(width - content.width, 0) * alignment)
            parts.append((top, borders[start] + indent, content))
        top += max((cell.content.height for cell in row), default=0)
    return Box(max(offset - COLUMN_GAP, 0), top, parts)


def text_width(line: str) -> int:
    """Return the display width, counting wide East Asian characters as 2, combining marks as 0."""
    if line.isascii():
        return len(line)
    return len(line) + sum(map(_extra_width, _NON_LATIN_CHAR.findall(line)))


@cache
def _extra_width(char: str) -> int:
    return (
        -1
        if unicodedata.combining(char)
        else int(unicodedata.east_asian_width(char) in "WF")
    )


def _wrap_lines(lines: list[str]) -> Iterator[str]:
    for line in lines:
        if len(line) <= WRAP_WIDTH:
            yield line
            continue
        for part in _WRAPPER.wrap(line):
            yield from (
                part[i : i + LONGEST_WORD] for i in range(0, len(part), LONGEST_WORD)
            )
