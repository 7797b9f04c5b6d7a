"""Selectors that locate HTML elements and extract values from them.

    PAGE.first("div", has_class="release_date").first("div", has_class="date").text()
    PAGE.first("nav").every("a").attr("href")

A selector that ends in ``every`` returns a list, or null if an earlier step matched nothing. All others
return a single value or null. Malformed HTML is tolerated: unmatched end tags are ignored, and an unclosed
element ends with its parent or the page. Comments, scripts and styles contribute no child elements or text.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple, Self

from shelfmill.functions.markup import unescape

# The HTML elements that have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_ATTRIBUTES_PATTERN = r"""(?: [^>=]++ | =\s*"[^"]*+" | =\s*'[^']*+' | = )*+"""
_MARKUP_RE = re.compile(
    rf"""(< (?: script (?=[\s/>]) .*? (?: </script (?=[\s/>]) [^>]* >? | \Z )
              | style (?=[\s/>]) .*? (?: </style (?=[\s/>]) [^>]* >? | \Z )
              | [a-z] {_ATTRIBUTES_PATTERN} >?
              | !-- .*? (?: --> | \Z )
              | [/!?] [^>]* >? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_RE = re.compile(
    rf"< (/?) ([A-Za-z][^\s/>]*+) ({_ATTRIBUTES_PATTERN}) >", re.ASCII | re.VERBOSE
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING_RE = re.compile(r"""(?:^|[\s"'])/\Z""")

_TAG_CACHE_SIZE = 20_000
_MAX_CACHED_TAG_LENGTH = 500


class Step(NamedTuple):
    """One traversal step from the current matches, with the filters an element must satisfy."""

    move: str
    tag: str
    has_class: str | None = None
    classes: str | None = None
    where: tuple[str, str] | None = None
    text: str | None = None

    def accepts(self, attributes: dict[str, str]) -> bool:
        """Return whether a start tag's attributes satisfy the filters."""
        classes = attributes.get("class", "").split()
        return (
            (not self.has_class or self.has_class in classes)
            and (not self.classes or self.classes.split() == classes)
            and (
                not self.where or attributes.get(self.where[0].lower()) == self.where[1]
            )
        )


@dataclass(frozen=True)
class Selector:
    """A sequence of traversal steps from the document root, and the value to extract from the matches.

    Steps accept these filters: ``has_class``, a single class name; ``classes``, the full class list
    in order; ``where``, an attribute's name and value; ``text``, the element's unstripped text.
    """

    steps: tuple[Step, ...] = ()
    take: str = "text"
    attribute: str | None = None

    def _then(self, move: str, tag: str, filters: dict) -> Self:
        return replace(self, steps=(*self.steps, Step(move, tag.lower(), **filters)))

    def first(self, tag: str, **filters) -> Self:
        """Select the first matching descendant in document order."""
        return self._then("first", tag, filters)

    def every(self, tag: str, **filters) -> Self:
        """Select all matching descendants."""
        return self._then("every", tag, filters)

    def next_sibling(self, tag: str, **filters) -> Self:
        """Select the first following sibling that matches."""
        return self._then("sibling", tag, filters)

    def text(self) -> Self:
        """Extract the unstripped text of all descendants, with entities decoded."""
        return replace(self, take="text")

    def html(self) -> Self:
        """Extract the element's outer HTML exactly as it appears in the source."""
        return replace(self, take="html")

    def attr(self, name: str) -> Self:
        """Extract an attribute's decoded value, or null if the attribute is missing."""
        return replace(self, take="attr", attribute=name.lower())

    def tag(self) -> Self:
        """Extract the tag name. This is the cheapest way to check that an element exists."""
        return replace(self, take="tag")

    @property
    def gives_list(self) -> bool:
        """Whether the selector returns a list."""
        return bool(self.steps) and self.steps[-1].move == "every"


PAGE = Selector()


@dataclass(frozen=True, slots=True)
class _Tag:
    name: str = ""
    is_end: bool = False
    has_content: bool = False
    passes: tuple[Step, ...] = ()
    attributes: dict[str, str] | None = None


class PageReader:
    """Evaluates a fixed list of selectors against many pages.

    Pages from the same site repeat the same tags, so parsing and matching results are cached per tag.
    """

    def __init__(self, selectors: Iterable[Selector]):
        self._selectors = list(selectors)
        self._steps = {step for selector in self._selectors for step in selector.steps}
        self._parse_cached = lru_cache(_TAG_CACHE_SIZE)(self._parse)

    def read(self, html: str) -> list[str | list[str | None] | None]:
        """Return the value of each selector for one page."""
        pieces = _MARKUP_RE.split(html)
        tags = [
            (
                self._parse_cached(markup)
                if len(markup) < _MAX_CACHED_TAG_LENGTH
                else self._parse(markup)
            )
            for markup in pieces[1::2]
        ]
        page = _Page(pieces, tags)
        return [page.select(selector) for selector in self._selectors]

    def _parse(self, markup: str) -> _Tag:
        if not (match := _TAG_RE.match(markup)):
            return _Tag()
        name, raw_attrs = match[2].lower(), match[3]
        if match[1]:
            return _Tag(name, is_end=True)
        attributes = {
            key.lower(): unescape("".join(value))
            for key, *value in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        matched_steps = tuple(
            step
            for step in self._steps
            if step.tag == name and step.accepts(attributes)
        )
        is_empty = (
            name in VOID_TAGS
            or name in ("script", "style")
            or _SELF_CLOSING_RE.search(raw_attrs)
        )
        return _Tag(name, False, not is_empty, matched_steps, attributes)


class _Page:
    """A page tokenized into alternating text and markup.

    Elements are identified by the index of their start tag; the document root is -1.
    """

    def __init__(self, pieces: list[str], tags: list[_Tag]):
        self._pieces, self._tags = pieces, tags
        self._passing = candidates_by_step = defaultdict(list)
        self._parent = parent = {-1: -1}
        self._ended_by = end_indices = [len(tags)] * (len(tags) + 1)
        stack, open_counts = [-1], defaultdict(int)
        for index, tag in enumerate(tags):
            if tag.passes:
                parent[index] = stack[-1]
                for step in tag.passes:
                    candidates_by_step[step].append(index)
            if tag.has_content:
                stack.append(index)
                open_counts[tag.name] += 1
            elif tag.is_end and open_counts[tag.name]:
                closed_name = None
                while closed_name != tag.name:
                    element = stack.pop()
                    closed_name, end_indices[element] = tags[element].name, index
                    open_counts[closed_name] -= 1
            else:
                end_indices[index] = index

    def select(self, selector: Selector) -> str | list[str | None] | None:
        matches = [-1]
        for step in selector.steps:
            if not matches:
                return None
            match_lists = [self._reach(context_node, step) for context_node in matches]
            matches = (
                match_lists[0]
                if len(match_lists) == 1
                else sorted(set().union(*match_lists))
            )
            if step.move != "every":
                matches = matches[:1]
        values = [self._value(element, selector) for element in matches]
        return values if selector.gives_list else next(iter(values), None)

    def _reach(self, context_node: int, step: Step) -> list[int]:
        scope = self._parent[context_node] if step.move == "sibling" else context_node
        candidates = self._passing[step]
        matches = candidates[
            bisect_right(candidates, context_node) : bisect_right(
                candidates, self._ended_by[scope]
            )
        ]
        if step.move == "sibling":
            matches = [element for element in matches if self._parent[element] == scope]
        if step.text is not None:
            matches = [
                element for element in matches if self._text(element) == step.text
            ]
        return matches

    def _text(self, element: int) -> str:
        return "".join(
            map(
                unescape,
                self._pieces[2 * element + 2 : 2 * self._ended_by[element] + 1 : 2],
            )
        )

    def _value(self, element: int, selector: Selector) -> str | None:
        if selector.take == "text":
            return self._text(element)
        tag = self._tags[element]
        end = self._ended_by[element]
        if selector.take == "html":
            has_end_tag = end < len(self._tags) and self._tags[end].name == tag.name
            return "".join(self._pieces[2 * element + 1 : 2 * end + 1 + has_end_tag])
        return (
            tag.attributes.get(selector.attribute)
            if selector.take == "attr"
            else tag.name
        )
