"""Parse a web page into a tree of its visible text blocks."""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LANDMARK_TAGS = frozenset({"article", "main"})

_PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes and the containers that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Boilerplate around an article is identified by tag, ARIA role, or a keyword in the class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer gdpr header masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sharing sidebar social sponsor
    sponsored subscribe""".split()
)
# A class or id is classified by its last word, ignoring these, so "share-price" is not boilerplate.
_GENERIC_LAYOUT_WORDS = frozenset(
    """area bar block body bottom box buttons col column container form global inline inner item
    items left links list main message page panel posts primary right section site slot top unit
    widget wrap wrapper""".split()
)
# Classes like "has-comments" describe an element's state or subject, not its purpose.
_STATE_PREFIXES = ("has-", "is-", "no-", "with-", "tag-", "category-")
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS_PATTERN = re.compile(r"\d+")
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
# References this long can exceed Python's integer parsing limit and are not valid characters.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{600,};?")


class Node(NamedTuple):
    """A text block or an element. `name` distinguishes elements that share a `tag`.

    `mark` holds the boilerplate hints found in the markup, if any.
    """

    parent: int
    tag: str
    name: str = ""
    mark: str = ""
    text: str = ""
    link_chars: int = 0


# Nodes in document order, starting with the body. A flat list avoids recursion on deep pages.
Page = list[Node]


def parse_page(html: str | None) -> Page:
    """Parse HTML into text blocks nested in their block elements. Malformed markup is tolerated."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html or ""))
    builder.close()
    return builder.page


def serialize(rows: list) -> bytes:
    """Serialize page or template nodes as compressed JSON to reduce shuffle size."""
    return zlib.compress(
        json.dumps(rows, ensure_ascii=False, separators=",:").encode(), 1
    )


def deserialize(payload: bytes) -> list[list]:
    return json.loads(zlib.decompress(payload))


def deserialize_page(payload: bytes) -> Page:
    return list(map(Node._make, deserialize(payload)))


@dataclass
class _Element:
    """An open element. `tag` is the source tag (`written`) unless its ARIA role overrides it."""

    written: str
    tag: str
    name: str = ""
    unread: bool = False
    cues: frozenset[str] = frozenset()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = [Node(-1, "body")]
        self._open = [_Element("body", "body")]
        self._open_tags: Counter[str] = Counter()
        # Node indices of the open elements. An element only gets a node once it contains text.
        self._numbers = [0]
        self._begun_articles = 0
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in _BLOCK_TAGS:
            self._close_implied(tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        element = _build_element(tag, attributes)
        parent = self._open[-1]
        if parent.tag == "pre":
            element.cues = frozenset()
        if tag == "article" and self._begun_articles:
            element.cues |= {"comment"}
        if (
            tag in _BLOCK_TAGS
            or element.unread
            or element.cues
            or tag == parent.written
        ):
            self._end_block()
            element.unread |= parent.unread
            self._open.append(element)
            self._open_tags[tag] += 1
        if tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close_nearest({tag})

    def handle_data(self, data: str) -> None:
        self._pieces.append(data)
        if self._in_link:
            self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The standard parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated trailing tag or comment as browsers do."""
        if _MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _close_down_to(self, depth: int) -> None:
        self._end_block()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().written] -= 1
        while len(self._numbers) > depth:
            self._begun_articles -= self.page[self._numbers.pop()].tag == "article"

    def _close_implied(self, tag: str) -> None:
        self._end_block()
        self._close_nearest(
            _PARAGRAPH_TAGS if tag in _PARAGRAPH_TAGS else {"p"}, _BLOCK_TAGS
        )
        if tag in _IMPLIED_END_TAGS:
            self._close_nearest(*_IMPLIED_END_TAGS[tag])

    def _close_nearest(self, tags, containers=()) -> None:
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].written in tags:
                self._close_down_to(depth)
                return
            if self._open[depth].written in containers:
                return

    def _end_block(self) -> None:
        if not self._open[-1].unread and (
            text := " ".join("".join(self._pieces).split())
        ):
            for element in self._open[len(self._numbers) :]:
                hints = " ".join(sorted(element.cues))
                self.page.append(
                    Node(self._numbers[-1], element.tag, element.name, hints)
                )
                self._numbers.append(len(self.page) - 1)
                self._begun_articles += element.tag == "article"
            link_chars = min(self._link_chars, len(text))
            self.page.append(
                Node(self._numbers[-1], TEXT_TAG, text=text, link_chars=link_chars)
            )
        self._pieces, self._link_chars = [], 0


def _build_element(tag: str, attributes: dict[str, str]) -> _Element:
    element = _Element(
        tag, tag, unread=tag in _IGNORED_TAGS, cues=_BOILERPLATE_TAGS & {tag}
    )
    if not attributes:
        return element
    role = attributes.get("role", "").lower()
    if role in LANDMARK_TAGS:
        element.tag = role
    # Ignore the id of a heading or section, since it reflects the title rather than the purpose.
    element_id = attributes.get("id", "")
    id_is_title = tag in HEADING_TAGS or (tag == "section" and element_id != "comments")
    names = f"{attributes.get('class', '')} {'' if id_is_title else element_id}".split()
    names = [name for name in names if not name.startswith(_STATE_PREFIXES)]
    element.name = _DIGITS_PATTERN.sub("", names[0]) if names else ""
    element.cues |= _BOILERPLATE_ROLES & {role}
    if _ARTICLE_WORDS.isdisjoint(names):
        element.cues = element.cues.union(*map(_extract_name_hints, names))
    if tag in HEADING_TAGS or tag in ("th", "tr"):
        element.cues -= {"header"}
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        element.unread = True
    return element


def _extract_name_hints(name: str) -> frozenset[str]:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    keywords = [
        word for word in words if word not in _GENERIC_LAYOUT_WORDS | _ARTICLE_WORDS
    ]
    hints = _BOILERPLATE_WORDS.intersection(keywords[-1:])
    return hints if _ARTICLE_WORDS.isdisjoint(words) else hints - {"header"}
