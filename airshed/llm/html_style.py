"""CSS style resolution for a page as a desktop browser renders it before any user interaction.

Declarations cascade by importance, specificity and source order. Selectors are matched top-down,
with each element propagating its partial matches, so deep nesting adds no matching cost. A rule
with an unsupported pseudo-class can reveal text but never hide it.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Set
from typing import NamedTuple

from airshed.llm.html_tree import Element

VIEWPORT_WIDTH_PX = 1280

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_RULE_FRAGMENT = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)\s*+(!\s*important)?"
)
_MEDIA_WIDTH = re.compile(
    r"\(\s*(min|max)-width\s*:\s*(\d{1,9}(?:\.\d+)?)(px|r?em)\s*\)"
)
_SQUARE = r"\[[^\[\]]*+\]"
_ROUND = r"\((?:[^()]|\([^()]*+\))*+\)"
_BRACKETS = f"{_SQUARE}|{_ROUND}"
_SELECTOR = re.compile(rf"(?:{_BRACKETS}|[^,])++")
_COMPOUND = re.compile(rf"([>+~]?)\s?((?:{_BRACKETS}|[^\s>+~])++)")
_SIMPLE = re.compile(rf"(::|[.#:]?)((?:[\w*-]|\\.)++)({_ROUND})?|({_SQUARE})")
_ATTRIBUTE = re.compile(
    r"""\[\s*([\w-]+)\s*(?:([~|^$*]?=)\s*["']?([^"'\]]*)["']?\s*)?\]"""
)

_NO_STEPS = frozenset()
_HIDDEN_VALUES = frozenset({"none", "hidden", "collapse"})
# Pseudo-classes that require user interaction, and legacy single-colon pseudo-elements.
_NEVER_MATCHING_PSEUDOS = frozenset(
    """active after before first-letter first-line focus focus-visible focus-within hover target
    visited""".split()
)
_ATTRIBUTE_OPERATORS = {
    None: lambda value, expected: True,
    "=": str.__eq__,
    "~=": lambda value, expected: expected in value.split(),
    "|=": lambda value, expected: f"{value}-".startswith(f"{expected}-"),
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": str.__contains__,
}


class _MatchTarget(NamedTuple):
    """An element with its tag, id and class selectors, 1-based position and sibling count."""

    element: Element
    names: set[str]
    place: int
    siblings: int


type _Test = Callable[[_MatchTarget], bool]

_PSEUDO_CLASS_PREDICATES: dict[str, _Test] = {
    "root": lambda target: target.element.tag == "html",
    "first-child": lambda target: target.place == 1,
    "last-child": lambda target: target.place == target.siblings,
    "only-child": lambda target: target.siblings == 1,
    "empty": lambda target: not target.element.children,
    "checked": lambda target: "checked" in target.element.attributes,
}


class _SelectorStep(NamedTuple):
    """A compound selector with its next combinator or, if it is last, the rule's declarations."""

    tests: list[_Test]
    combinator: str
    declarations: list[tuple]


class _SelectorIndex:
    """All selector steps, numbered sequentially and indexed by a required tag, id or class."""

    def __init__(self, root: Element):
        self.steps = []
        self._first = set()
        self._by_name = defaultdict(set)
        for order, (selectors, body) in enumerate(_iter_css_rules(root)):
            for selector in _SELECTOR.findall(" ".join(selectors.split())):
                self._add(_COMPOUND.findall(selector), body, order)

    def satisfied(self, target: _MatchTarget, *propagated: Set[int]) -> Iterator[int]:
        """Yield the ids of the initial and propagated steps that the element matches."""
        for name in target.names & self._by_name.keys():
            step_ids = set().union(
                *(self._by_name[name] & ids for ids in (self._first, *propagated))
            )
            yield from (
                i for i in step_ids if all(test(target) for test in self.steps[i].tests)
            )

    def _add(self, compounds: list[tuple[str, str]], body: str, order: int) -> None:
        parts = [_parse_simple_selectors(compound) for _, compound in compounds]
        selectors = [selector for part in parts for selector in part]
        declarations = _parse_declarations(body, (0, _specificity(selectors), order))
        if not all(parts) or not all(
            _compile_predicate(*selector) for selector in selectors
        ):
            declarations = [
                entry for entry in declarations if entry[-1] not in _HIDDEN_VALUES
            ]
        self._first.add(len(self.steps))
        for position, part in enumerate(parts, 1):
            names = [
                prefix + name for prefix, name, _ in part if name and ":" not in prefix
            ]
            self._by_name[names[-1] if names else "*"].add(len(self.steps))
            tail = (
                ("end", declarations)
                if position == len(parts)
                else (compounds[position][0], [])
            )
            self.steps.append(
                _SelectorStep(
                    [
                        *filter(
                            None, (_compile_predicate(*selector) for selector in part)
                        )
                    ],
                    *tail,
                )
            )


def assign_styles(root: Element) -> None:
    """Set every element's ``style`` from the page's stylesheets and its inline style."""
    index = _SelectorIndex(root)
    stack = [([root], _NO_STEPS, _NO_STEPS)]
    while stack:
        siblings, descendant_steps, child_steps = stack.pop()
        adjacent_steps, sibling_steps = _NO_STEPS, set()
        for position, element in enumerate(siblings, 1):
            declarations = _parse_declarations(element.attributes.get("style"), (1,))
            next_steps = defaultdict(set)
            if index.steps:
                target = _MatchTarget(element, _names(element), position, len(siblings))
                propagated = (
                    descendant_steps,
                    child_steps,
                    adjacent_steps,
                    sibling_steps,
                )
                for step_id in index.satisfied(target, *propagated):
                    declarations += index.steps[step_id].declarations
                    next_steps[index.steps[step_id].combinator].add(step_id + 1)
                adjacent_steps = next_steps["+"]
                sibling_steps |= next_steps["~"]
            element.style = {name: value for *_, name, value in sorted(declarations)}
            if children := [
                child for child in element.children if isinstance(child, Element)
            ]:
                inherited = (
                    descendant_steps | next_steps[""]
                    if "" in next_steps
                    else descendant_steps
                )
                stack.append((children, inherited, next_steps.get(">", _NO_STEPS)))


def _names(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _parse_declarations(text: str | None, priority: tuple) -> list[tuple]:
    """Parse text-related declarations into tuples that sort by ascending cascade precedence."""
    matches = enumerate(_DECLARATION.findall(text.lower()) if text else ())
    return [
        (bool(important), priority, i, name, value)
        for i, (name, value, important) in matches
    ]


def _iter_css_rules(root: Element) -> Iterator[tuple[str, str]]:
    """Yield the selectors and body of each applicable rule with text-related declarations."""
    for sheet in (
        node for node in root.descendants() if node.tag == "style" and node.children
    ):
        if not isinstance(sheet.children[0], str) or not _matches_screen_media(
            sheet.attributes.get("media")
        ):
            continue
        open_blocks = [("", True)]
        for text, brace in _RULE_FRAGMENT.findall(_COMMENT.sub("", sheet.children[0])):
            if brace == "{":
                (outer, applies), prelude = (
                    open_blocks[-1],
                    text.rpartition(";")[2].strip(),
                )
                open_blocks.append(
                    (prelude, applies and _at_rule_applies(outer.lower()))
                )
            elif len(open_blocks) > 1:
                selectors, applies = open_blocks.pop()
                if (
                    applies
                    and not selectors.startswith("@")
                    and _parse_declarations(text, ())
                ):
                    yield selectors, text


def _at_rule_applies(prelude: str) -> bool:
    """Return whether the rules inside a block with this prelude apply."""
    if prelude.startswith("@media"):
        return _matches_screen_media(prelude.removeprefix("@media"))
    return not prelude or (
        prelude.startswith(("@layer", "@supports")) and " not " not in prelude
    )


def _matches_screen_media(queries: str | None) -> bool:
    def matches_condition(condition: str) -> bool:
        if not (width := _MEDIA_WIDTH.fullmatch(condition)):
            return condition in ("", "all", "screen")
        pixels = float(width[2]) * (1 if width[3] == "px" else 16)
        return (
            VIEWPORT_WIDTH_PX >= pixels
            if width[1] == "min"
            else VIEWPORT_WIDTH_PX <= pixels
        )

    for query in (
        " ".join(raw_query.split()) for raw_query in (queries or "").lower().split(",")
    ):
        conditions = query.removeprefix("only ").removeprefix("not ").split(" and ")
        if all(map(matches_condition, conditions)) != query.startswith("not "):
            return True
    return False


def _parse_simple_selectors(compound: str) -> list[tuple[str, str, str]]:
    """Split a compound selector into (prefix, name, bracketed argument) tuples."""
    return [
        (
            prefix,
            name.replace("\\", "") if prefix in (".", "#") else name.lower(),
            argument + attribute,
        )
        for prefix, name, argument, attribute in _SIMPLE.findall(compound)
    ]


def _specificity(selectors: list[tuple[str, str, str]]) -> tuple[int, int, int]:
    ids = classes = tags = 0
    for selector in selectors:
        for prefix, name, _ in (
            _parse_simple_selectors(selector[2][1:-1])
            if selector[1] == "not"
            else [selector]
        ):
            ids += prefix == "#"
            classes += prefix in (".", ":") or not name
            tags += not prefix and name not in ("", "*")
    return ids, classes, tags


def _compile_predicate(prefix: str, name: str, argument: str) -> _Test | None:
    """Compile a simple selector into a predicate, or return None if it is unsupported."""
    if prefix == "::" or (prefix == ":" and name in _NEVER_MATCHING_PSEUDOS):
        return lambda target: False
    if prefix == ":" and name == "not" and not re.search(r"[\s,>+~]", argument):
        tests = [
            _compile_predicate(*selector)
            for selector in _parse_simple_selectors(argument[1:-1])
        ]
        return (
            (lambda target: not all(test(target) for test in tests))
            if all(tests)
            else None
        )
    if prefix == ":" and name == "nth-child" and argument[1:-1].isdecimal():
        return lambda target: argument == f"({target.place})"
    if prefix == ":":
        return _PSEUDO_CLASS_PREDICATES.get(name)
    if name:
        return lambda target: prefix + name in target.names
    if not (match := _ATTRIBUTE.fullmatch(argument)):
        return None
    key = match[1].lower()
    compare = _ATTRIBUTE_OPERATORS[match[2]]
    expected = match[3]
    return lambda target: key in target.element.attributes and compare(
        target.element.attributes[key], expected
    )
