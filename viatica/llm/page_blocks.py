"""HTML parsing into leaf blocks: the runs of visible text between block-level tags.

Pages are rarely well formed, so the parser closes elements the way browsers do and ignores
unmatched end tags.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_BLOCK_LEVEL_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not part of the page's body text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object option script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys([*HEADINGS, "p"], HEADINGS),
}
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
# Python's int() rejects strings with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element. ``names`` holds its class, id and role; ``block`` is its nearest block-level ancestor or self."""

    tag: str
    parent: Element | None = None
    names: str = ""
    in_link: bool = False
    unseen: bool = False
    outer_block: Element | None = None

    @property
    def block(self) -> Element:
        return self.outer_block or self


@dataclass(slots=True, eq=False)
class Block:
    """A block's text, the innermost element containing it, and its link density (the fraction of text in links)."""

    text: str
    element: Element
    link_share: float


@dataclass(slots=True)
class Page:
    """A parsed page: its title, its blocks in document order, and its elements with parents before children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=lambda: [Element("page")])


def parse_page(html: str) -> Page:
    """Parse HTML into blocks, decoding character references and collapsing whitespace and ``<br>`` to single spaces."""
    parser = _PageParser()
    # The newline flushes any trailing text. A truncated tag or comment is not emitted, as in a browser.
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html) + "\n")
    parser.end_block()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._current = self.page.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A block-level tag inside a hidden inline element does not close the enclosing paragraph.
        is_block = (
            tag in _BLOCK_LEVEL_TAGS
            and self._current.unseen == self._current.block.unseen
        )
        if is_block:
            self.end_block()
            while (
                open_tag := self._current.block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == self._current.tag == "a":
            self._close(tag)
        if tag in _VOID_TAGS:
            return
        parent = self._current
        element = Element(
            tag, parent, "", parent.in_link, parent.unseen or tag in _NON_CONTENT_TAGS
        )
        element.outer_block = None if is_block else parent.block
        if attributes := dict(attrs):
            element.names = " ".join(
                filter(None, map(attributes.get, _NAMING_ATTRIBUTES))
            )
            element.in_link |= tag == "a" and "href" in attributes
            # Treat html and body as visible: pages that hide them reveal them later with JavaScript.
            if tag not in ("html", "body"):
                element.unseen |= "hidden" in attributes or bool(
                    _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
                )
        self.page.elements.append(element)
        self._current = element
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        block = self._current.block
        if self._open[tag]:
            self._close(tag)
        if self._current.block is not block or tag == "p" and not self._current.unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append((data, self._current))
        elif self._current.tag == "title" and not self.page.title:
            self.page.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join([data for data, _ in fragments]).split())
        ):
            sizes = [
                (len(data), element)
                for data, element in fragments
                if not data.isspace()
            ]
            first_element = sizes[0][1]
            container = (
                first_element
                if all(element is first_element for _, element in sizes)
                else first_element.block
            )
            link_chars = sum(size for size, element in sizes if element.in_link)
            self.page.blocks.append(
                Block(text, container, link_chars / sum(size for size, _ in sizes))
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and everything inside it."""
        while True:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return
