"""Event-driven parsing of HTML into lines of text, each with its tag count and containing element."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object option script select style svg template textarea title video".split()
)
FORMATTING_TAGS = frozenset("b big em font i small strong u".split())
FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
ATTRIBUTION_TAGS = frozenset("cite time".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Words in class names and ids that indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright crumbs disclaimer disqus foot footer gdpr header login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply share sharing
    side sidebar signup skip social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# Class names that describe a state or a topic, such as "has-sidebar" or "tag-social", not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled|disabled)(?!\S))"
)
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Maps a start tag to the open elements it implicitly closes, whose end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}}


@dataclass(eq=False)
class Element:
    """An HTML element, including state inherited from its ancestors. The document root has no ``parent``."""

    tag: str
    parent: Element | None = None
    outer_block: Element | None = None
    classes: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False
    has_control: bool = False

    @property
    def block(self) -> Element:
        return (
            self
            if self.tag in BLOCK_TAGS or self.outer_block is None
            else self.outer_block
        )

    def is_like(self, other: Element) -> bool:
        return (self.tag, self.classes) == (other.tag, other.classes)

    def lineage(self) -> Iterator[Element]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class Line(NamedTuple):
    """The text between two block boundaries. ``n_tags`` counts the start tags since the previous line."""

    text: str
    n_linked_chars: int
    n_tags: int
    block: Element
    is_attributed: bool

    @property
    def n_own_chars(self) -> int:
        return len(self.text) - self.n_linked_chars

    @property
    def is_heading(self) -> bool:
        return self.block.tag in HEADING_TAGS

    @property
    def is_link(self) -> bool:
        return 5 * self.n_linked_chars > 4 * len(self.text) and not self.is_heading

    @property
    def is_prose(self) -> bool:
        return not (self.is_heading or self.is_link)


class LineReader(HTMLParser):
    """HTML parser that collects ``lines`` and ``blocks`` in document order. Accepts any string without raising."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks = [Element("")]
        self._inside = self.blocks[0]
        self._n_open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._n_linked_chars = self._n_tags = 0
        self._after_break = self._is_attributed = False
        self.feed(html)
        self.close()
        self._end_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._inside.is_unseen:
            self._end_line()
        if tag in BLOCK_TAGS and not (
            self._inside.is_unseen and not self._inside.block.is_unseen
        ):
            while (
                block := self._inside.block
            ).tag == "p" or block.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block.tag)
        self._n_tags += 1
        self._is_attributed |= tag in ATTRIBUTION_TAGS
        if tag in FORM_CONTROL_TAGS:
            self._inside.block.has_control = True
        if tag == "br":
            self._break_line()
        elif tag not in VOID_TAGS:
            self._open(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._n_open[tag] - 1
        while self._n_open[tag] > target_depth >= 0:
            if self._inside.tag in BLOCK_TAGS and not self._inside.is_unseen:
                self._end_line()
            self._n_open[self._inside.tag] -= 1
            self._inside = self._inside.parent

    def handle_data(self, data: str) -> None:
        if not self._inside.is_unseen:
            self._parts.append(data)
            self._n_linked_chars += len(data.strip()) * self._inside.is_link
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unrecognized sections."""
        return self.parse_bogus_comment(i, report)

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._inside
        # Syntax highlighters use class names such as "comment", which would be mistaken for boilerplate.
        in_code = self._n_open["pre"] or self._n_open["code"]
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            not in_code and _has_boilerplate_attributes(tag, attributes)
        )
        # A link to the home page inside an <h1> is the site name.
        is_boilerplate |= (
            tag == "a" and attributes.get("href") == "/" and parent.block.tag == "h1"
        )
        is_ignored = (
            parent.is_unseen
            or tag in NON_TEXT_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and tag not in BLOCK_TAGS)
        )
        # Skip plain formatting tags so that a misnested end tag cannot close a block.
        if tag in FORMATTING_TAGS and not is_ignored:
            return
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._inside = Element(
            tag,
            parent,
            parent.block,
            attributes.get("class", ""),
            is_boilerplate,
            is_ignored,
            is_link,
        )
        self._n_open[tag] += 1
        if tag in BLOCK_TAGS:
            self.blocks.append(self._inside)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_line()
        self.handle_data(" ")
        self._after_break = not self._inside.is_unseen

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            n_linked_chars = min(self._n_linked_chars, len(text))
            self.lines.append(
                Line(
                    text,
                    n_linked_chars,
                    self._n_tags,
                    self._inside.block,
                    self._is_attributed,
                )
            )
            self._n_tags = 0
        self._parts, self._n_linked_chars, self._is_attributed = [], 0, False


def _has_boilerplate_attributes(tag: str, attributes: dict[str, str]) -> bool:
    if not attributes or tag in ("html", "body", "main"):
        return False
    # Ignore heading ids, which are usually slugs of the heading text.
    identifiers = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
    words = (
        word.lower()
        for word in IDENTIFIER_WORD_PATTERN.findall(
            MODIFIER_CLASS_PATTERN.sub("", identifiers)
        )
    )
    return attributes.get(
        "role"
    ) in BOILERPLATE_ROLES or not BOILERPLATE_KEYWORDS.isdisjoint(words)


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        "style" in attributes
        and HIDDEN_STYLE_PATTERN.search(attributes["style"]) is not None
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or has_hidden_style
    )
