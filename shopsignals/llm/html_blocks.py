"""Extract the visible text blocks of an HTML page and classify them using the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# Region IDs for boilerplate blocks and for top-level blocks outside any container.
CHROME, LOOSE = -1, 0


def _parse_names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_CONTENT_TAGS = _parse_names(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
_BOILERPLATE_TAGS = _parse_names("aside dialog footer form menu nav")
_CONTAINER_TAGS = _parse_names("article center div main section td")
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | _parse_names(
        "address blockquote body br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 "
        "h5 h6 header hgroup hr li ol p pre summary table tbody tfoot th thead tr ul"
    )
)
_IMPLICITLY_CLOSED_TAGS = _parse_names("dd dt li td th tr")

# Keywords in a class, id or role attribute that indicate ads or other boilerplate.
_ADVERT_WORDS = _parse_names(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored"
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _parse_names(
    "aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup related replies reply share sidebar sidenav signup "
    "social subscribe toolbar topbar topnav widget"
)
# State classes such as has-sidebar describe the surrounding layout, not the element itself.
_STATE_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MENU_LINK_DENSITY = 0.7


class Block(NamedTuple):
    """A text block, such as a paragraph or heading. Blocks in one container share a ``region``."""

    tag: str
    text: str
    region: int


def split_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    If the markup identifies a main article, it is the only region and the rest is ``CHROME``.
    """
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser may reject them.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    parser.end_block()
    _propagate_totals_and_roles(parser.elements)

    content = [block for block in parser.texts if not block.is_chrome]
    if article := _select_main_element(
        [block.element.article for block in content], content
    ):
        regions = {block: 1 for block in content if block.belongs_to(article)}
    else:
        main = _select_main_element([block.element.main for block in content], content)
        regions = {
            block: block.element.region
            for block in content
            if not block.is_menu and (main is None or block.element.main is main)
        }
    return [
        Block(block.element.tag, block.text, regions.get(block, CHROME))
        for block in parser.texts
    ]


class _Role(Enum):
    UNSEEN = auto()
    CHROME = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: _Element | None = None
    role: _Role | None = None
    # Set during parsing: the nearest block-level element and flags inherited from the parent.
    block: _Element | None = None
    unseen: bool = False
    in_link: bool = False
    # Aggregated over the element's subtree.
    chars: int = 0
    blocks: int = 0
    has_title: bool = False
    # Set after parsing: the role that excludes it, and its enclosing article, main and region.
    ruled_out: _Role | None = None
    article: _Element | None = None
    main: _Element | None = None
    region: int = LOOSE


@dataclass(eq=False, slots=True)
class _TextBlock:
    element: _Element
    text: str
    link_chars: int

    @property
    def is_chrome(self) -> bool:
        el = self.element
        is_headline = (
            el.ruled_out is _Role.HEADER and el.tag == "h1" and (el.article or el.main)
        )
        return el.ruled_out is not None and not is_headline

    def belongs_to(self, article: _Element) -> bool:
        """Check if the block is in the article or, if that has no h1, is an h1 in the same main."""
        el = self.element
        is_title = (
            el.tag == "h1"
            and not article.has_title
            and el.main is article.main is not None
        )
        return el.article is article or is_title

    @property
    def is_menu(self) -> bool:
        return (
            self.link_chars > _MENU_LINK_DENSITY * len(self.text)
            and self.element.tag != "h1"
        )


class _BlockParser(HTMLParser):
    """Parser that collects elements and text blocks, tolerating missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self._current = _Element("body")
        self._current.block = self._current
        self.elements, self.texts = [self._current], []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._current.unseen:
            self.end_block()
            if tag != "br":
                self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._current.block.tag == tag:
                self.handle_endtag(tag)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._current
        self._current = element = _Element(tag, parent, _infer_role(tag, dict(attrs)))
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.unseen = parent.unseen or element.role is _Role.UNSEEN
        element.in_link = parent.in_link or tag == "a"
        self.elements.append(element)
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self._current.block is self._current and not self._current.unseen:
                self.end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._parts.append(data)
            self._link_chars += len(data.strip()) * self._current.in_link

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = self._current.block
            block.chars += len(text)
            block.blocks += 1
            block.has_title |= block.tag == "h1"
            self.texts.append(_TextBlock(block, text, self._link_chars))
        self._parts, self._link_chars = [], 0


def _infer_role(tag: str, attributes: dict[str, str | None]) -> _Role | None:
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", names))
    }
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if tag in _NON_CONTENT_TAGS or hidden:
        return _Role.UNSEEN
    if tag not in _BLOCK_TAGS:
        return _Role.UNSEEN if words & _ADVERT_WORDS else None
    if tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return _Role.CHROME
    if tag == "header" or "header" in words:
        return _Role.HEADER
    if tag == "article":
        return _Role.ARTICLE
    return _Role.MAIN if "main" in (tag, attributes.get("role")) else None


def _propagate_totals_and_roles(elements: list[_Element]) -> None:
    """Aggregate subtree totals bottom-up, then propagate roles top-down."""
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.blocks += element.blocks
        element.parent.has_title |= element.has_title
    for index, element in enumerate(descendants, 1):
        parent, role = element.parent, element.role
        # Treat a nested article as a user comment on the outer article.
        if role is _Role.ARTICLE and parent.article:
            role = _Role.CHROME
        # An element with the title and most of the text is a page wrapper, regardless of its name.
        has_most_text = element.blocks > 1 and 2 * element.chars > root.chars
        is_article_header = role is _Role.HEADER and parent.article
        is_page_wrapper = element.has_title and has_most_text and not is_article_header
        element.ruled_out = parent.ruled_out
        if role in (_Role.CHROME, _Role.HEADER) and not is_page_wrapper:
            element.ruled_out = (
                _Role.CHROME if parent.ruled_out is _Role.CHROME else role
            )
        element.article = element if role is _Role.ARTICLE else parent.article
        element.main = parent.main or (element if role is _Role.MAIN else None)
        is_container = (
            element.tag in _CONTAINER_TAGS and 1 < element.blocks < root.blocks
        )
        element.region = index if is_container else parent.region


def _select_main_element(
    ancestors: list[_Element | None], content: list[_TextBlock]
) -> _Element | None:
    """Select the ancestor with the title, or the largest if it has at least a third of the text."""
    sizes: Counter[_Element | None] = Counter()
    for ancestor, block in zip(ancestors, content):
        sizes[ancestor] += len(block.text)
    best = max(
        filter(None, sizes), key=lambda el: (el.has_title, sizes[el]), default=None
    )
    return (
        best if best and (best.has_title or 3 * sizes[best] >= sizes.total()) else None
    )
