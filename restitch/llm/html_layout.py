"""Parse a web page into text lines and block elements using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag names, grouped by their role in the page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | frozenset("blockquote dd dt figcaption li p pre".split())
CONTAINERS = frozenset("article center div form main section td".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_GROUPING = frozenset(
    "address caption details dl fieldset figure hgroup hr ol summary table th tr ul".split()
)
_BLOCKS = PROSE | CONTAINERS | BOILERPLATE_TAGS | _GROUPING
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words commonly found in the class, id or role of boilerplate elements.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar signup social sponsor sponsored
    subscribe toolbar widget
    """.split())
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Block:
    """A block element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive).

    ``marks`` holds the boilerplate markers found in its tag name and attributes.
    """

    tag: str
    classes: str
    marks: frozenset[str]
    parent: Block | None
    in_article: bool
    start: int
    stop: int = 0


@dataclass(slots=True)
class Line:
    """The text between two block boundaries, with counts of its non-link characters, links and tags."""

    text: str
    unlinked: int
    links: int
    tags: int
    block: Block


def parse_layout(html: str) -> tuple[list[Line], list[Block]]:
    """Return the lines in document order and the non-empty blocks in post-order, ending with the page's root block.

    Tolerates unclosed, doubly closed and misnested tags. Scripts, styles, controls and hidden elements yield no text.
    """
    parser = _LayoutParser()
    # Python rejects integer strings with thousands of digits, and no valid code point is that long.
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.blocks


@dataclass(slots=True)
class _OpenElement:
    tag: str
    block: Block
    hidden: bool
    linked: bool


class _LayoutParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Block] = []
        self._page = Block("", "", frozenset(), None, False, 0)
        self._open = [_OpenElement("", self._page, hidden=False, linked=False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = self._links = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in _BLOCKS:
            while (
                current_tag := self._open[-1].block.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(current_tag)
        if tag in _BLOCKS or tag == "br":
            self._end_line()
        self._tags += 1
        if tag not in _VOID:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in _BLOCKS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._parts.append(data)
            self._linked += len(data.strip()) if element.linked else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self._end_block(self._page)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        # Inside <pre>, a class such as "comment" is syntax highlighting, not a boilerplate marker.
        markers = (
            frozenset()
            if parent.block.tag == "pre"
            else _find_boilerplate_markers(tag, attributes)
        )
        hidden = tag in _IGNORED_TAGS or _is_invisible(attributes)
        block = parent.block
        if tag in _BLOCKS:
            in_article = (
                block.in_article
                or tag in ("article", "main")
                or attributes.get("role") == "main"
            )
            block = Block(
                tag,
                attributes.get("class", ""),
                markers,
                block,
                in_article,
                len(self.lines),
            )
        elif markers:
            hidden = True
        elif not hidden and tag not in ("a", "span"):
            # Skip formatting tags: they don't affect layout, and their end tags must not close nested blocks.
            return
        in_link = "href" in attributes if tag == "a" else parent.linked
        self._links += tag == "a" and in_link and not hidden
        self._open.append(_OpenElement(tag, block, parent.hidden or hidden, in_link))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCKS:
                self._end_block(self._open[-1].block)
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self, block: Block) -> None:
        self._end_line()
        block.stop = len(self.lines)
        if block.start < block.stop:
            self.blocks.append(block)

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            non_link_chars = max(len(text) - self._linked, 0)
            self.lines.append(
                Line(
                    text, non_link_chars, self._links, self._tags, self._open[-1].block
                )
            )
            self._tags = 0
        self._parts.clear()
        self._linked = self._links = 0


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = BOILERPLATE_TAGS & {tag}
    # Ignore heading ids, which are usually slugs of the heading text, such as "related-work".
    for attribute in attributes.keys() & (
        {"class", "role"} if tag in HEADINGS else {"class", "id", "role"}
    ):
        for name in attributes[attribute].split():
            words = [word.lower() for word in _NAME_WORD.findall(name)]
            if _MODIFIER_WORDS.isdisjoint(words):
                markers |= _BOILERPLATE_WORDS.intersection(words)
    return markers


def _is_invisible(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE_STYLE.search(attributes.get("style", "")) is not None
    )
