"""Resolve the CSS properties that control text visibility and layout from a page's own styles.

Supports tag, class and id selectors with child and descendant combinators. Other selectors and
all at-rules are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from ordermill.llm.html_tree import Element

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*:\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?:\s*+>\s*+|\s++){_COMPOUND})*+")
_STEP = re.compile(rf"({_COMPOUND})\s*(>|\Z)?")
_NAME = re.compile(r"\*|[.#]?[\w-]+")


class SelectorMatchState(NamedTuple):
    """Selector steps matched by an element (`own`) and by it or any ancestor (`reached`).

    A step is a compound selector, identified by (rule index, step index). It matches only if all
    preceding steps match.
    """

    own: frozenset[tuple[int, int]] = frozenset()
    reached: frozenset[tuple[int, int]] = frozenset()


class _Rule(NamedTuple):
    """A CSS rule that sorts by cascade precedence.

    Each step holds its simple selectors and whether the next step must match a direct child.
    """

    specificity: tuple[int, int, int]
    place: int
    steps: list[tuple[frozenset[str], bool]]
    declarations: list[tuple[str, str, str]]

    @classmethod
    def of(cls, selector: str, rule_index: int, declarations: list) -> "_Rule":
        steps = [
            (_parse_compound_selector(step[1]), step[2] is not None)
            for step in _STEP.finditer(selector)
        ]
        num_ids, num_classes = selector.count("#"), selector.count(".")
        num_tags = (
            len(_NAME.findall(selector)) - num_ids - num_classes - selector.count("*")
        )
        return cls((num_ids, num_classes, num_tags), rule_index, steps, declarations)

    def fits(
        self, step_index: int, names: frozenset[str], parent: SelectorMatchState
    ) -> bool:
        required_names, _ = self.steps[step_index]
        _, is_child_combinator = self.steps[step_index - 1]
        ancestor_matches = parent.own if is_child_combinator else parent.reached
        return required_names <= names and (
            step_index == 0 or (self.place, step_index - 1) in ancestor_matches
        )


class PageStyles:
    """An index of the CSS rules in all of a page's `style` elements."""

    def __init__(self, root: Element):
        parsed_rules = (
            rule
            for stylesheet in _iter_stylesheets(root)
            for rule in _parse_css_rules(stylesheet)
        )
        self._by_name = defaultdict(list)
        self._by_last_step = {}
        for rule_index, (selector, declarations) in enumerate(parsed_rules):
            rule = _Rule.of(selector, rule_index, declarations)
            self._by_last_step[rule_index, len(rule.steps) - 1] = rule
            for step_index, (names, _) in enumerate(rule.steps):
                self._by_name[min(names)].append((rule, step_index))

    def body_lineage(self) -> SelectorMatchState:
        """Return the selector match state for `body`, which the parsed tree omits."""
        html_state = self.lineage(Element("html"), SelectorMatchState())
        return self.lineage(Element("body"), html_state)

    def lineage(
        self, element: Element, parent: SelectorMatchState
    ) -> SelectorMatchState:
        """Return an element's selector match state. Skip matching if the page has no rules."""
        if not self._by_name:
            return parent
        class_selectors = (
            f".{name}" for name in (element.attributes.get("class") or "").split()
        )
        id_selector = f"#{element.attributes.get('id') or ''}"
        names = frozenset(("*", element.tag, id_selector, *class_selectors))
        candidates = (step for name in names for step in self._by_name.get(name, ()))
        matches = frozenset(
            (rule.place, i) for rule, i in candidates if rule.fits(i, names, parent)
        )
        return SelectorMatchState(
            matches,
            parent.reached if matches <= parent.reached else parent.reached | matches,
        )

    def properties(
        self, element: Element, match_state: SelectorMatchState
    ) -> dict[str, str]:
        """Resolve the cascade by `!important`, then inline style, specificity and source order."""
        matching_rules = sorted(
            filter(None, map(self._by_last_step.get, match_state.own))
        )
        declarations = [
            declaration for rule in matching_rules for declaration in rule.declarations
        ]
        if inline_style := element.attributes.get("style"):
            declarations += _DECLARATION.findall(_COMMENT.sub("", inline_style).lower())
        declarations.sort(key=lambda declaration: bool(declaration[2]))
        return {name: value for name, value, _ in declarations}


def _parse_compound_selector(compound: str) -> frozenset[str]:
    return frozenset(
        name if name[0] in ".#" else name.lower() for name in _NAME.findall(compound)
    )


def _iter_stylesheets(root: Element) -> Iterator[str]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == "style" and element.attributes.get("media") != "print":
            yield from (child for child in element.children if isinstance(child, str))
        elif element.tag not in ("noscript", "template"):
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]


def _parse_css_rules(stylesheet: str) -> Iterator[tuple[str, list]]:
    """Yield (selector, declarations) for each supported selector outside at-rules."""
    depth, selectors = 0, ""
    tokens = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
    for text, brace in zip(tokens[::2], tokens[1::2]):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif (
            brace == "}"
            and depth == 1
            and (declarations := _DECLARATION.findall(text.lower()))
        ):
            yield from (
                (selector, declarations) for selector in _supported_selectors(selectors)
            )
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


def _supported_selectors(selectors: str) -> Iterator[str]:
    """Yield the supported selectors in a selector list. Only top-level commas are separators."""
    depth = 0
    for candidate in map(str.strip, selectors.split(",")):
        if depth == 0 and _SELECTOR.fullmatch(candidate):
            yield candidate
        depth += sum(map(candidate.count, "([")) - sum(map(candidate.count, ")]"))
