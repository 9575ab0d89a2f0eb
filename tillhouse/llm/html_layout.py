"""Page layout analysis: use the markup to identify candidate content lines and group related lines."""

import re
from collections import Counter, defaultdict
from collections.abc import Hashable
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from tillhouse.llm.html_lines import (
    CONTAINER_TAGS,
    CONTENT_TAGS,
    HEADER_WORDS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    Line,
)

# Score multiplier for a container with an h1, halved if the h1 is a few lines above the container instead.
# On a page without an h1, the multiplier applies to containers named as content.
HEADLINE_FACTOR = 4
HEADLINE_LINES = 3
MENU_LINK_SHARE = 0.7
MENU_LINKS = 3
MAX_BYLINE_CHARS = 60
MAX_ADVERT_CHARS = 300
MIN_COMMENTED_CHARS = 300

# Labels that introduce ads and user comments, in English, German, French and Spanish.
_ADVERT_LABEL = re.compile(
    r"(advertisement|sponsored( content| links)?|anzeige|werbung|publicité|publicidad):?",
    re.I,
)
_COMMENTS_LABEL = re.compile(
    r"(\d+ |readers?'? )?(comments?|replies|responses|kommentare?|commentaires?|comentarios?)( \(\d+\))?:?",
    re.I,
)
# Comment headings that include a count or mention readers, so they cannot be mistaken for article headings.
_COMMENTS = "(comments?|kommentare?|commentaires?|comentarios?)"
_THREAD_HEADING = re.compile(
    rf"((\d+ |readers?'? ){_COMMENTS}|{_COMMENTS} \(\d+\)):?", re.I
)


class _ElementContext(NamedTuple):
    """An element's context in the tree. ``box`` is the nearest multi-line container, possibly the element itself."""

    box: Element
    article: Element | None = None
    is_declared_content: bool = False
    furniture_words: frozenset[str] = frozenset()


class _LinePrefixSums:
    """Prefix sums that give per-element line totals in O(1), keeping runtime linear on deeply nested pages."""

    def __init__(self, lines: list[Line]):
        self._chars = [
            0,
            *accumulate(len(line.text) - line.link_chars for line in lines),
        ]
        self._headlines = [0, *accumulate(line.element.tag == "h1" for line in lines)]
        self._menus = [0, *accumulate(map(_is_menu, lines))]

    def chars(self, element: Element) -> int:
        return self._chars[element.end] - self._chars[element.first]

    def menu_lines(self, element: Element) -> int:
        return self._menus[element.end] - self._menus[element.first]

    def has_headline(self, element: Element) -> bool:
        return self._headlines[element.end] > self._headlines[element.first]

    def has_most_text(self, element: Element) -> bool:
        return element.end > element.first and 2 * self.chars(element) > self._chars[-1]


class Layout:
    """Locate the main content of a page from its structure.

    The ``readable`` mask excludes boilerplate, menus and, if the page declares its content, any lines outside it.
    """

    def __init__(self, lines: list[Line], elements: list[Element]):
        self._lines = lines
        self._settings = _settings(lines, elements)
        is_excluded = [
            self._is_furniture(line.element) or _is_menu(line) or _is_label(line)
            for line in lines
        ]
        self.readable = ~np.array(is_excluded, bool) & ~_mark_comment_threads(lines)
        is_headline = self.readable & np.array(
            [line.element.tag == "h1" for line in lines], bool
        )
        is_declared = self.readable & np.array(
            [self._settings[line.element].is_declared_content for line in lines], bool
        )
        char_counts = np.array([len(line.text) for line in lines])
        is_small_fraction = (
            HEADLINE_FACTOR * char_counts[is_declared].sum()
            < char_counts[self.readable].sum()
        )
        only_teasers = (
            is_small_fraction
            and is_headline.any()
            and not is_headline[is_declared].any()
        )
        if is_declared.any() and not only_teasers:
            self.readable = is_declared
        self._headlines = np.flatnonzero(self.readable & is_headline)

    def region(self, dense_chars: np.ndarray, dense_alone: np.ndarray) -> np.ndarray:
        """Return a mask of readable lines in the container and similar siblings that score highest on ``dense_chars``.

        An article is selected in full. A generic container is trimmed at both ends to lines that are marked in
        ``dense_alone`` or are clearly part of its body text.
        """
        containers = self._best_holders(dense_chars)
        in_region = np.zeros(len(self._lines), bool)
        if containers[0].tag == "article":
            for article in [
                elem for elem in containers if self._has_headline(elem.first, elem.end)
            ] or containers:
                in_region[article.first : article.end] = True
        else:
            first, last = self._trimmed(containers, dense_alone)
            in_region[self._with_headline(first) : last + 1] = True
        return in_region & self.readable

    def _with_headline(self, first: int) -> int:
        """Return the start index, extended to include an h1 just above it.

        A linked h1 above the content's own heading is treated as the site name and skipped.
        """
        candidates = self._headlines[
            (self._headlines >= first - HEADLINE_LINES) & (self._headlines <= first)
        ]
        if not len(candidates):
            return first
        is_site_name = (
            _has_high_link_density(self._lines[candidates[-1]])
            and self._lines[first].element.tag in HEADING_TAGS
        )
        return first if is_site_name else candidates[-1]

    def _is_furniture(self, element: Element) -> bool:
        """Return whether an element is boilerplate. This includes article headers, except for their headings."""
        context = self._settings[element]
        if element.tag in HEADING_TAGS and context.is_declared_content:
            return bool(context.furniture_words - HEADER_WORDS)
        return bool(context.furniture_words)

    def _best_holders(self, dense_chars: np.ndarray) -> list[Element]:
        scores = Counter()
        for line, char_count in zip(self._lines, dense_chars.tolist(), strict=True):
            context = self._settings[line.element]
            scores[context.article or context.box] += char_count
        sibling_groups = defaultdict(list)
        for container in scores:
            sibling_groups[_get_sibling_key(container)].append(container)
        return max(
            sibling_groups.values(),
            key=lambda group: sum(map(scores.get, group)) * self._prominence(group),
        )

    def _prominence(self, containers: list[Element]) -> float:
        first = containers[0].first
        if self._has_headline(first, containers[-1].end):
            return HEADLINE_FACTOR
        if len(containers) > 1 and all(
            _is_user_comment(container, self._lines) for container in containers
        ):
            return 1 / HEADLINE_FACTOR
        if containers[0].is_named_content and not len(self._headlines):
            return HEADLINE_FACTOR
        return (
            HEADLINE_FACTOR / 2
            if self._has_headline(first - HEADLINE_LINES, first)
            else 1
        )

    def _trimmed(
        self, containers: list[Element], dense_alone: np.ndarray
    ) -> tuple[int, int]:
        indices = [
            index
            for index in range(containers[0].first, containers[-1].end)
            if self.readable[index]
        ]
        dense_keys = {
            _get_sibling_key(self._lines[index].element)
            for index in indices
            if dense_alone[index]
        }
        selected_containers = set(containers)

        def is_content_line(index: int) -> bool:
            element = self._lines[index].element
            container = self._settings[element].box
            if container not in selected_containers:
                return dense_alone[index] and not _is_user_comment(
                    container, self._lines
                )
            is_nested_container = (
                element is not container and element.tag in CONTAINER_TAGS - {"td"}
            )
            return (
                dense_alone[index]
                or not is_nested_container
                or _get_sibling_key(element) in dense_keys
            )

        content_indices = list(filter(is_content_line, indices)) or indices
        return content_indices[0], content_indices[-1]

    def _has_headline(self, first: int, end: int) -> bool:
        return self._headlines.searchsorted(first) < self._headlines.searchsorted(end)


def _get_sibling_key(element: Element) -> Hashable:
    """Return a grouping key for similar siblings. Generic classless elements are ambiguous, so each is its own key."""
    is_groupable = element.style_class or element.tag in ("section", "article")
    return (
        (element.parent, element.tag, element.style_class) if is_groupable else element
    )


def _is_user_comment(container: Element, lines: list[Line]) -> bool:
    """Return whether a container starts like a user comment, with a short line that is not a heading."""
    first_line = lines[container.first]
    return (
        len(first_line.text) <= MAX_BYLINE_CHARS
        and first_line.element.tag not in HEADING_TAGS
    )


def _has_high_link_density(line: Line) -> bool:
    return line.link_chars >= MENU_LINK_SHARE * len(line.text.replace(" | ", ""))


def _is_menu(line: Line) -> bool:
    """Return whether a line looks like a menu. Paragraphs need several links, since one long link may be content."""
    return _has_high_link_density(line) and (
        line.element.tag not in PARAGRAPH_TAGS or line.links >= MENU_LINKS
    )


def _is_label(line: Line) -> bool:
    """Return whether a line labels an ad or a comment section.

    Most label words can be legitimate article text when they appear in a heading, paragraph, list or table.
    """
    if line.element.tag in HEADING_TAGS - {"h1"}:
        return bool(_THREAD_HEADING.fullmatch(line.text))
    is_standalone = line.element.tag == "div" and len(line.text) <= MAX_BYLINE_CHARS
    return is_standalone and any(
        pattern.fullmatch(line.text) for pattern in (_ADVERT_LABEL, _COMMENTS_LABEL)
    )


def _mark_comment_threads(lines: list[Line]) -> np.ndarray:
    """Return a mask of comment threads that follow body text in the same container.

    A thread starts at a heading such as "3 comments" and runs to the end of the container, or to the next heading
    of the same or a higher level.
    """
    char_offsets = [0, *accumulate(len(line.text) for line in lines)]
    mask = np.zeros(len(lines), bool)
    end = 0
    heading_tag = ""
    for index, line in enumerate(lines):
        tag = line.element.tag
        parent = line.element.parent
        if tag in HEADING_TAGS and (index >= end or tag <= heading_tag):
            follows_text = (
                char_offsets[index] - char_offsets[parent.first] >= MIN_COMMENTED_CHARS
            )
            end = (
                parent.end
                if follows_text and _THREAD_HEADING.fullmatch(line.text)
                else 0
            )
            heading_tag = tag
        mask[index] = index < end
    return mask


def _settings(
    lines: list[Line], elements: list[Element]
) -> dict[Element, _ElementContext]:
    root, *blocks = elements
    prefix_sums = _LinePrefixSums(lines)
    contexts = {root: _ElementContext(root)}
    wrappers = _find_content_wrappers(lines, elements, prefix_sums)
    for element in blocks:
        parent_context = contexts[element.parent]
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and element.end - element.first > 1
        )
        boilerplate_words = element.furniture_words
        if is_multiline_container and _is_boilerplate_container(
            element, parent_context.article, lines, prefix_sums
        ):
            boilerplate_words |= {"insert"}
        contexts[element] = _ElementContext(
            box=(
                element
                if is_multiline_container or element.tag == "main"
                else parent_context.box
            ),
            article=parent_context.article
            or (element if element.tag == "article" else None),
            is_declared_content=parent_context.is_declared_content
            or element.tag in CONTENT_TAGS,
            furniture_words=parent_context.furniture_words.union(
                () if element in wrappers else boilerplate_words
            ),
        )
    return contexts


def _is_boilerplate_container(
    container: Element,
    article: Element | None,
    lines: list[Line],
    prefix_sums: _LinePrefixSums,
) -> bool:
    """Return whether a multi-line container, possibly inside ``article``, looks like an ad, comments or a link list."""
    first_line, second_line = lines[container.first : container.first + 2]
    if prefix_sums.has_headline(container):
        return False
    if container.tag in CONTENT_TAGS:
        follows_text = article is not None and container.first > article.first + 1
        return follows_text and _is_user_comment(container, lines)
    if _ADVERT_LABEL.fullmatch(first_line.text):
        return prefix_sums.chars(
            container
        ) <= MAX_ADVERT_CHARS and not prefix_sums.has_most_text(container)
    if first_line.element.tag not in HEADING_TAGS:
        return False
    if _COMMENTS_LABEL.fullmatch(first_line.text):
        # A sibling paragraph after the heading indicates an article section about comments, not a comment thread.
        return not (
            second_line.element.parent is first_line.element.parent
            and second_line.element.tag in PARAGRAPH_TAGS
        )
    return prefix_sums.menu_lines(container) >= max(
        container.end - container.first - 1, MENU_LINKS
    )


def _find_content_wrappers(
    lines: list[Line], elements: list[Element], prefix_sums: _LinePrefixSums
) -> set[Element]:
    """Return the elements that wrap the main content and so are not boilerplate, regardless of their names.

    A wrapper contains ``main``, or most of the text along with an h1. On a page without an h1, the first article
    qualifies if it contains most of the text and starts with a heading.
    """
    content_elements = [element for element in elements if element.tag == "main"]
    article = next((element for element in elements if element.tag == "article"), None)
    if article and prefix_sums.has_most_text(article):
        starts_with_heading = lines[article.first].element.tag in HEADING_TAGS
        if (
            prefix_sums.has_headline(article)
            or starts_with_heading
            and not prefix_sums.has_headline(elements[0])
        ):
            content_elements.append(article)
    wrappers = set()
    for ancestor in content_elements:
        while ancestor and ancestor not in wrappers:
            wrappers.add(ancestor)
            ancestor = ancestor.parent
    flagged = (
        element
        for element in elements
        if element.furniture_words and not element.furniture_words & HEADER_WORDS
    )
    return wrappers | {
        element
        for element in flagged
        if prefix_sums.has_most_text(element) and prefix_sums.has_headline(element)
    }
