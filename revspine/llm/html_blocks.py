"""Segmentation of HTML pages into text blocks, each tagged with a page zone inferred from the markup."""

import re
from collections import Counter
from enum import Enum, auto
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags and ARIA roles by category.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS.union(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Keywords in class names and ids that indicate boilerplate, a layout or topic modifier, or article content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|content|entry|main|post|story)([-_]*(body|content|text))?"
)

# Truncate to eight digits: that already exceeds the Unicode range, and int() rejects thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Zone(Enum):
    """The page region that text belongs to, inferred from its enclosing elements."""

    PAGE = auto()
    ARTICLE = auto()
    FORM = auto()
    FURNITURE = auto()
    UNSEEN = auto()


class Block(NamedTuple):
    """A paragraph, heading, list item or table cell, with whitespace collapsed."""

    text: str
    link_density: float
    is_heading: bool
    zone: Zone


class _Element(NamedTuple):
    """An open element, with the tag and zone of its nearest block-level ancestor (or its own, if it is a block)."""

    tag: str
    zone: Zone
    is_block: bool
    is_link: bool
    block_tag: str
    block_zone: Zone


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in document order. Unclosed and unmatched tags are tolerated, as in a browser."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, while HTMLParser rejects unknown ones.
    parser.feed(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html).replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.PAGE, True, False, "", Zone.PAGE)]
        self._open_counts: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Content inside a hidden inline element, such as a video fallback, does not split the surrounding text.
        in_hidden_inline = (
            self._open[-1].zone is Zone.UNSEEN
            and self._open[-1].block_zone is not Zone.UNSEEN
        )
        is_block = tag in _BLOCK_TAGS and not in_hidden_inline
        if tag == "br" and not in_hidden_inline:
            self._line_break()
        elif is_block:
            self.end_block()
            if self._open[-1].block_tag == "p":
                self.handle_endtag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block_tag == tag:
                self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            attributes = {name: (value or "").lower() for name, value in attrs}
            zone = _classify_zone(tag, attributes, parent.zone)
            is_link = tag == "a" and "href" in attributes
            block = (tag, zone) if is_block else (parent.block_tag, parent.block_zone)
            self._open.append(
                _Element(tag, zone, is_block, parent.is_link or is_link, *block)
            )
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        closed_tag = None
        while self._open_counts.get(tag) and closed_tag != tag:
            if self._open[-1].is_block:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if (
            element.zone in (Zone.PAGE, Zone.ARTICLE)
            or element.zone is element.block_zone
        ):
            self._parts.append(data)
            self._linked += len(" ".join(data.split())) if element.is_link else 0
            self._after_break = self._after_break and data.isspace()

    def end_block(self) -> None:
        element = self._open[-1]
        if (
            self._parts
            and element.block_zone is not Zone.UNSEEN
            and (text := " ".join("".join(self._parts).split()))
        ):
            is_heading = element.block_tag in _HEADINGS
            self.blocks.append(
                Block(text, self._linked / len(text), is_heading, element.block_zone)
            )
        self._parts, self._linked, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if parent_zone is Zone.UNSEEN or tag in _HIDDEN_TAGS or is_hidden:
        return Zone.UNSEEN
    if "main" in (tag, attributes.get("role")):
        return Zone.ARTICLE
    if parent_zone is Zone.FURNITURE or tag in ("html", "body"):
        return parent_zone

    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    is_page_header = parent_zone is not Zone.ARTICLE and any(
        name.endswith("header") for name in (tag, *names)
    )
    has_boilerplate_name = tag not in _HEADINGS and any(
        map(_is_boilerplate_name, names)
    )
    if (
        tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or is_page_header
        or has_boilerplate_name
    ):
        return Zone.FURNITURE
    if tag == "article" or (
        tag in _BLOCK_TAGS and any(map(_ARTICLE_NAME_PATTERN.fullmatch, names))
    ):
        return Zone.ARTICLE
    return Zone.FORM if tag == "form" else parent_zone


def _is_boilerplate_name(name: str) -> bool:
    words = re.findall("[a-z]+", name)
    return _MODIFIER_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
