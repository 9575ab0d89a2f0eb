"""Parse a web page into a sequence of lines using the standard library's event-based HTML parser.

A line is the text between two block boundaries, regardless of line breaks in the source. Each line records its tag
count and enclosing element. Missing and unmatched end tags are tolerated.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in a page.
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("blockquote p pre".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PARAGRAPH_TAGS
    | frozenset(
        "address br caption dd details dl dt fieldset figcaption figure hr html legend li ol summary table th tr ul".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noembed noframes noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTENT_TAGS = frozenset("article main".split())

# Words in a class, id or role that indicate boilerplate.
HEADER_WORDS = frozenset("header masthead".split())
BOILERPLATE_WORDS = HEADER_WORDS | frozenset("""
    ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot
    footer gdpr login menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    promotion recommended related replies reply respond search share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget
    """.split())
# Words that indicate the main content.
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Names containing these words describe an element's state or topic, not its role, e.g. "has-sidebar" or "tag-social".
QUALIFIER_WORDS = frozenset(
    "category closed enabled has no open tag with without".split()
)

# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """A block element spanning lines ``first`` to ``end`` (exclusive). ``tag`` is its resolved semantic tag."""

    tag: str
    style_class: str
    furniture_words: frozenset[str]
    parent: "Element | None"
    first: int
    end: int = 0
    is_named_content: bool = False


@dataclass
class Line:
    text: str
    link_chars: int
    links: int
    tags: int
    element: Element


class _OpenTag(NamedTuple):
    """An entry in the stack of open elements.

    ``hidden`` means browsers do not render it. ``muted`` means its text is skipped as hidden or inline boilerplate.
    """

    tag: str
    is_block: bool
    hidden: bool
    muted: bool


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and all block elements in document order. The first element is the page root."""
    parser = _LineParser()
    # Python rejects integer strings with thousands of digits. Truncated to eight, they still exceed the Unicode range.
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BYTE ORDER MARK}"))
    )
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.elements = [Element("body", "", frozenset(), None, 0)]
        self._block = self.elements[0]
        self._open = [_OpenTag("", is_block=True, hidden=False, muted=False)]
        self._open_count = Counter()
        self._link_first_line: int | None = None
        self._pieces: list[str] = []
        self._link_chars = self._links = self._tags = 0

    @property
    def _muted(self) -> bool:
        return self._open[-1].muted

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        # Treat a custom element as a block unless it appears within inline text.
        is_block = (
            tag in BLOCK_TAGS
            or "-" in tag
            and not self._pieces
            and self._block.tag in CONTAINER_TAGS | {"html"}
        )
        if is_block:
            self._make_way_for(tag)
        self._tags += 1
        if tag in VOID_TAGS:
            return
        name_words = _extract_name_words(tag, attributes)
        boilerplate_words = _find_boilerplate_words(tag, attributes, name_words)
        is_hidden = self._open[-1].hidden or _is_hidden(tag, attributes)
        skip_text = self._muted or is_hidden
        if is_block:
            style_class = attributes.get("class", "")
            self._block = Element(
                _resolve_tag(tag, attributes),
                style_class,
                boilerplate_words,
                self._block,
                len(self.lines),
            )
            self._block.is_named_content = bool(name_words & CONTENT_WORDS)
            self.elements.append(self._block)
        # Exempt code, since syntax highlighters emit spans with the class "comment".
        elif boilerplate_words and not (
            self._open_count["pre"] or self._open_count["code"]
        ):
            skip_text = True
        if tag == "a":
            self._abandon_link()
            if "href" in attributes or not attributes.keys() & {"name", "id"}:
                self._link_first_line = len(self.lines)
                self._links += 1
        self._open.append(_OpenTag(tag, is_block, is_hidden, skip_text))
        self._open_count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_first_line = None
        if self._open_count[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS and not self._muted:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._muted and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            if self._link_first_line is not None:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_line()
        self._block.end = len(self.lines)

    def _make_way_for(self, block_tag: str) -> None:
        """Close open elements that cannot contain ``block_tag``.

        Inline elements around an article were most likely left unclosed by mistake.
        """
        while block_tag in CONTENT_TAGS and not (
            (inner := self._open[-1]).is_block or inner.hidden or inner.tag == "a"
        ):
            self._close(inner.tag)
        for end_tag in ("p", *_IMPLIED_END_TAGS.get(block_tag, ())):
            if self._block.tag == end_tag and block_tag != "br":
                self._close(end_tag)
        if not self._muted:
            self._end_line()

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, is_block, *_ = self._open.pop()
            self._open_count[closed_tag] -= 1
            if closed_tag == "a":
                self._abandon_link()
            if is_block:
                if not self._muted:
                    self._end_line()
                self._block.end = len(self.lines)
                self._block = self._block.parent

    def _abandon_link(self) -> None:
        """Limit an unclosed link to its first line, so the rest of the page is not classified as a menu."""
        if self._link_first_line is not None and self._link_first_line < len(
            self.lines
        ):
            for line in self.lines[self._link_first_line + 1 :]:
                line.link_chars = 0
            self._link_chars = 0
        self._link_first_line = None

    def _end_line(self) -> None:
        """Flush the buffered text as a line. If there is no text, the tag count carries over to the next line."""
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(
                    text, self._link_chars, self._links, max(self._tags, 1), self._block
                )
            )
            self._tags = 0
        self._pieces.clear()
        self._link_chars = self._links = 0


def _resolve_tag(tag: str, attributes: dict[str, str]) -> str:
    if tag in BLOCK_TAGS and tag not in ("div", "section"):
        return tag
    if (role := attributes.get("role")) in CONTENT_TAGS:
        return role
    return tag if tag in BLOCK_TAGS else "div"


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    return (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )


def _find_boilerplate_words(
    tag: str, attributes: dict[str, str], name_words: set[str]
) -> frozenset[str]:
    matches = BOILERPLATE_WORDS & name_words | BOILERPLATE_TAGS & {tag}
    return (
        matches | {"decoration"} if attributes.get("aria-hidden") == "true" else matches
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the lowercase words in an element's custom tag name and attributes that describe its role."""
    names = [tag] if "-" in tag else []
    if attributes and tag not in ("html", "body", "main"):
        # Skip heading ids, which are generated from the heading text, and multi-word labels, which may be titles.
        name_attributes = (
            ("class", "role")
            if tag in HEADING_TAGS
            else ("class", "id", "itemprop", "role")
        )
        names += " ".join(
            attributes.get(attribute, "") for attribute in name_attributes
        ).split()
        if len(label_words := attributes.get("aria-label", "").split()) == 1:
            names += label_words
    tokenized_names = (
        {word.lower() for word in _NAME_WORD.findall(name)} for name in names
    )
    return set().union(
        *(words for words in tokenized_names if not words & QUALIFIER_WORDS)
    )
