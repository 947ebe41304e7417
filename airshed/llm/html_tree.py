"""A lenient HTML tree builder that infers omitted tags."""

import html
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field

# Element categories defined by the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("ul ol menu dir".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("thead tbody tfoot".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_TABLE_PARTS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_TABLE_SCOPE = frozenset({"table", "template"})
_SCOPE = _TABLE_SCOPE | CELL_TAGS | {"caption", "object"}
_ITEM_SCOPE = _SCOPE | (BLOCK_TAGS - {"address", "div", "p"})
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE),
    "option": ({"option"}, _SCOPE | {"select"}),
    "optgroup": ({"optgroup", "option"}, _SCOPE | {"select"}),
    "rp": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "rt": ({"rp", "rt"}, _SCOPE | {"ruby"}),
    "a": ({"a"}, _SCOPE | BLOCK_TAGS),
}

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)

    def descendants(self) -> Iterator["Element"]:
        """Yield all descendant elements in document order."""
        stack = self.children[::-1]
        while stack:
            if isinstance(child := stack.pop(), Element):
                yield child
                stack += child.children[::-1]


def parse(page: str) -> Element:
    """Parse any string into an ``html`` element whose only child holds the head and body content."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tree, pos = _OpenElementStack(), 0
    root_elements = {
        "body": tree.stack[0],
        "html": Element("html", children=tree.stack[:1]),
    }
    while match := _MARKUP.search(page, pos):
        tree.add_text(_unescape(page[pos : match.start()]))
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if tag in root_elements:
            root_elements[tag].attributes.update(_parse_attributes(match["attributes"]))
        if tag in ("", "head", *root_elements):
            continue
        if match["end"]:
            tree.end(tag)
            continue
        tree.start(tag, _parse_attributes(match["attributes"]))
        if match["attributes"].endswith("/") and tree.find({"svg", "math"}, BLOCK_TAGS):
            tree.close({tag}, BLOCK_TAGS)
        elif tag in _RAW_TEXT_END:
            content = page[pos : (pos := _RAW_TEXT_END[tag].search(page, pos).start())]
            tree.add_text(_unescape(content) if tag == "textarea" else content)
    tree.add_text(_unescape(page[pos:]))
    return root_elements["html"]


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


class _OpenElementStack:
    """The stack of open elements, from the root to the current insertion point.

    Depths are also indexed by tag, so lookups never scan the stack, however deep it is. An element
    closed before its descendants leaves a ``None`` placeholder.
    """

    def __init__(self):
        self.stack: list[Element | None] = [Element("body")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._inline_depths: list[int] = []

    def add_text(self, text: str) -> None:
        if text:
            self.stack[-1].children.append(text)

    def find(self, tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = self._innermost(tags)
        is_out_of_scope = (
            0 < depth < len(self.stack) - 1 and self._innermost(scope) > depth
        )
        return 0 if is_out_of_scope else depth

    def close(self, tags: Collection[str], scope: Collection[str]) -> bool:
        if depth := self.find(tags, scope):
            self._close_from(depth)
        return depth > 0

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _TABLE_PARTS:
            self._enter_table(tag)
        if tag in _IMPLIED_END_TAGS:
            self.close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self.close({"p"}, _SCOPE)
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._close_from(len(self.stack) - 1)
        self._open(Element(tag, attributes))

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag, {})
        elif tag == "template":
            self.close({tag}, ())
        elif tag in _TABLE_PARTS or tag == "table":
            self.close({tag}, _TABLE_SCOPE)
        elif tag in BLOCK_TAGS:
            if (
                not self.close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE)
                and tag == "p"
            ):
                self.stack[-1].children.append(Element(tag))
        elif depth := self.find({tag}, _SCOPE):
            # Block elements opened inside an inline element stay open after it closes.
            while self._inline_depths and self._inline_depths[-1] >= depth:
                inline_depth = self._inline_depths.pop()
                self._depths[self.stack[inline_depth].tag].pop()
                self.stack[inline_depth] = None
            self._close_from(len(self.stack))

    def _innermost(self, tags: Collection[str]) -> int:
        max_depth = 0
        for tag in tags:
            if (depths := self._depths.get(tag)) and depths[-1] > max_depth:
                max_depth = depths[-1]
        return max_depth

    def _close_from(self, depth: int) -> None:
        while len(self.stack) > depth or self.stack[-1] is None:
            if element := self.stack.pop():
                self._depths[element.tag].pop()
                if element.tag not in BLOCK_TAGS:
                    self._inline_depths.pop()

    def _enter_table(self, tag: str) -> None:
        """Pop to a valid parent for a table part, opening an implied ``tr`` if a cell needs one."""
        parent_tags = {"table"}
        if tag == "tr" or tag in CELL_TAGS:
            parent_tags |= ROW_GROUP_TAGS if tag == "tr" else ROW_GROUP_TAGS | {"tr"}
        if depth := self.find(parent_tags, _TABLE_SCOPE):
            self._close_from(depth + 1)
            if tag in CELL_TAGS and self.stack[-1].tag != "tr":
                self._open(Element("tr"))

    def _open(self, element: Element) -> None:
        self.stack[-1].children.append(element)
        if element.tag in _VOID_TAGS:
            return
        self._depths[element.tag].append(len(self.stack))
        if element.tag not in BLOCK_TAGS:
            self._inline_depths.append(len(self.stack))
        self.stack.append(element)
