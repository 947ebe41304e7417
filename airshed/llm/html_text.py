"""Extract the visible text of HTML pages, with a layout similar to a text-mode browser's."""

import math
import re
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.llm.html_layout import Box, Cell, FlowBuilder, layout_table
from airshed.llm.html_style import assign_styles
from airshed.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse,
)
from airshed.llm.text import apply_text_udf

# Tags that the default browser stylesheet hides, surrounds with blank lines, indents or preformats.
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
_SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_LINE_BREAK_TAGS = BLOCK_TAGS | CELL_TAGS | {"caption", "option", "tr"}
_INDENTED_TAGS = frozenset({"blockquote", "dd"})
_PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})

# Roman numerals in descending order of value.
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
# Fraction of a cell's padding that goes to the left of its text.
_ALIGNMENTS = {"center": 0.5, "right": 1.0}

# Maximum colspan and rowspan allowed by the HTML standard.
_MAX_COLUMNS, _MAX_ROWS = 1000, 65534

_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column containing all visible text.

    An existing ``text`` column is overwritten and other columns are preserved. Block elements start
    new lines, paragraphs and headings are separated by a blank line, list items get bullets or
    numbers, and table cells are aligned in columns, with long cells wrapped. Navigation and footers
    are kept. Scripts and similar elements, closed dialogs and details, and content hidden by
    ``hidden``, ``display: none`` or ``visibility: hidden`` (inline or in the page's stylesheets)
    are omitted. Malformed markup is accepted and a null page yields an empty string. Each input row
    produces one output row, so an empty DataFrame yields an empty result.
    """
    return pages.withColumn("text", apply_text_udf(render, "string", col("html"))).drop(
        "html"
    )


def render(page: bytes) -> str:
    """Render HTML as text. A hidden body is still rendered, assuming a script would reveal it."""
    assign_styles(root := parse(page.decode(errors="replace")))
    flow = FlowBuilder()
    stack = [_write(root.children[0].children, _RenderContext(), flow)]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return flow.box().paint()


# Trampolined generator: yields a generator per child element to avoid the recursion limit.
type _Steps[T] = Generator[_Steps[None], None, T]


@dataclass
class _ListCounter:
    """A list's next item number and its numbering ``type``, which is None for bulleted lists."""

    numerals: str | None = None
    number: int = 1
    step: int = 1


class _RenderContext(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    wraps: bool = False
    counter: _ListCounter | None = None


def _resolve_style(element: Element) -> dict[str, str]:
    """Return the page's styles for an element, merged over the browser defaults."""
    tag, attributes = element.tag, element.attributes
    if tag in _HIDDEN_TAGS:
        return {"display": "none"}
    if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
        return {"display": "none"} | element.style
    return (
        {"white-space": "pre"} | element.style
        if tag in _PREFORMATTED_TAGS
        else element.style
    )


def _inherit_context(context: _RenderContext, style: dict[str, str]) -> _RenderContext:
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = context._replace(visible=style["visibility"] == "visible")
    if "white-space" in style:
        context = context._replace(preformatted=style["white-space"].startswith("pre"))
    return context


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _layout_box(nodes: Iterable[Element | str], context: _RenderContext) -> _Steps[Box]:
    flow = FlowBuilder(context.wraps)
    yield from _write(nodes, context, flow)
    return flow.box()


def _write(
    nodes: Iterable[Element | str], context: _RenderContext, flow: FlowBuilder
) -> _Steps[None]:
    for node in nodes:
        if isinstance(node, str):
            _write_text(node, context, flow)
        elif (style := _resolve_style(node)).get("display") != "none":
            breaks = _count_surrounding_breaks(
                node.tag, style.get("display", ""), context
            )
            flow.separate(breaks)
            yield _write_content(node, _inherit_context(context, style), flow)
            flow.separate(breaks)


def _write_text(text: str, context: _RenderContext, flow: FlowBuilder) -> None:
    if context.visible and context.preformatted:
        flow.put(text)
        return
    text = _WHITESPACE.sub(" ", text) if context.visible else " "
    flow.space |= text.startswith(" ")
    flow.put(text.strip(" "))
    flow.space |= text.endswith(" ")


def _count_surrounding_breaks(tag: str, display: str, context: _RenderContext) -> int:
    if display.startswith("inline"):
        return 0
    if tag in _SPACED_TAGS and not (tag in LIST_TAGS and context.counter is not None):
        return 2
    return int(
        tag in _LINE_BREAK_TAGS
        or display in ("block", "flex", "grid", "list-item", "table")
    )


def _write_content(
    element: Element, context: _RenderContext, flow: FlowBuilder
) -> _Steps[None]:
    tag, children = element.tag, element.children
    if tag == "br":
        flow.breaks += 1
    elif tag == "table":
        yield from _write_table(element, context, flow)
    elif tag == "li" or tag in _INDENTED_TAGS:
        marker = _format_list_marker(element, context.counter) if tag == "li" else "  "
        flow.put_box((yield from _layout_box(children, context)).after(marker))
    elif tag in LIST_TAGS:
        counter = _create_list_counter(element) if tag == "ol" else _ListCounter()
        yield from _write(children, context._replace(counter=counter), flow)
    elif tag == "details" and "open" not in element.attributes:
        summaries = [
            child for child in children if getattr(child, "tag", "") == "summary"
        ]
        yield from _write(summaries, context, flow)
    elif tag in _PREFORMATTED_TAGS and children and isinstance(children[0], str):
        yield from _write(
            [children[0].removeprefix("\n"), *children[1:]], context, flow
        )
    else:
        yield from _write(children, context, flow)


def _create_list_counter(ordered_list: Element) -> _ListCounter:
    step = -1 if "reversed" in ordered_list.attributes else 1
    item_count = sum(
        getattr(child, "tag", "") == "li" for child in ordered_list.children
    )
    start = _get_int_attribute(ordered_list, "start", item_count if step < 0 else 1)
    return _ListCounter(ordered_list.attributes.get("type", "1"), start, step)


def _format_list_marker(item: Element, counter: _ListCounter | None) -> str:
    if counter is None or counter.numerals is None:
        return "* "
    number = _get_int_attribute(item, "value", counter.number)
    counter.number = number + counter.step
    numeral = _format_numeral(number, counter.numerals.lower())
    return f"{numeral.upper() if counter.numerals.isupper() else numeral}. "


def _format_numeral(number: int, list_type: str) -> str:
    """Format as letters (type ``a``) or Roman numerals (``i``) if in range, otherwise as digits."""
    numeral = ""
    if list_type == "a":
        while number > 0:
            number, letter_index = divmod(number - 1, 26)
            numeral = chr(ord("a") + letter_index) + numeral
    elif list_type == "i" and 0 < number < 4000:
        for symbol, value in _ROMAN_NUMERALS.items():
            count, number = divmod(number, value)
            numeral += symbol * count
    return numeral or str(number)


class _CellSlot(NamedTuple):
    """A table cell with its column range ``[start, end)`` and the last row it spans."""

    start: int
    end: int
    last_row: float
    element: Element
    context: _RenderContext


def _write_table(
    table: Element, context: _RenderContext, flow: FlowBuilder
) -> _Steps[None]:
    """Write the caption and any content outside cells, then the rows with their cells aligned."""
    non_cell_nodes = []

    def iter_parts(
        parent: Element, parent_context: _RenderContext, tags: frozenset[str]
    ) -> Iterator[tuple]:
        for node in sorted(
            parent.children, key=lambda node: getattr(node, "tag", "") == "tfoot"
        ):
            if isinstance(node, str) or node.tag not in tags | ROW_GROUP_TAGS:
                non_cell_nodes.append(node)
            elif (style := _resolve_style(node)).get("display") != "none":
                node_context = _inherit_context(parent_context, style)
                yield from (
                    [(parent, node, node_context)]
                    if node.tag in tags
                    else iter_parts(node, node_context, tags)
                )

    grid, rowspans, last_group = [], [], None
    for row_index, (group, *row) in enumerate(
        iter_parts(table, context, frozenset({"tr"}))
    ):
        rowspans = [
            slot
            for slot in rowspans
            if slot.last_row >= row_index and group is last_group
        ]
        grid.append(
            list(_assign_cell_slots(iter_parts(*row, CELL_TAGS), row_index, rowspans))
        )
        rowspans, last_group = (
            sorted(rowspans + grid[-1], key=lambda slot: slot.start),
            group,
        )

    rows = []
    num_columns = max((slots[-1].end for slots in grid if slots), default=0)
    for slots in grid:
        rows.append([])
        for start, end, _, cell, cell_context in slots:
            wraps = cell_context.wraps or end < num_columns
            content = yield from _layout_box(
                cell.children, cell_context._replace(wraps=wraps)
            )
            align = cell.style.get("text-align", cell.attributes.get("align", ""))
            rows[-1].append(
                Cell(start, end, content, _ALIGNMENTS.get(align.lower(), 0.0))
            )
    flow.put_box(caption := (yield from _layout_box(non_cell_nodes, context)))
    flow.separate(min(caption.height, 1))
    flow.put_box(layout_table(rows))


def _assign_cell_slots(
    cells: Iterable[tuple], row_index: int, rowspans: list[_CellSlot]
) -> Iterator[_CellSlot]:
    """Place a row's cells left to right, skipping columns occupied by rowspans from earlier rows."""
    column, pending_spans = 0, rowspans[::-1]
    for _, cell, context in cells:
        while pending_spans and pending_spans[-1].start <= column:
            column = max(column, pending_spans.pop().end)
        start = column
        column = column + min(
            max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMNS
        )
        height = min(_get_int_attribute(cell, "rowspan", 1), _MAX_ROWS) or math.inf
        yield _CellSlot(start, column, row_index + height - 1, cell, context)
