"""Parse HTML into text blocks that reference their position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

CONTENT, UNMARKED, BOILERPLATE = 1, 0, -1

# Void elements have no end tag, skipped ones have no visible prose, and inline ones add no break.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "button iframe noscript script select style svg template textarea title".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that are implicitly closed by the next start tag of the same type.
IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Paragraph-level elements, and layout elements that group unrelated sections of a page.
PARAGRAPH_TAGS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre".split())
LAYOUT_TAGS = frozenset(["", "body", "html", "tr"])
# Tags and class, id or role keywords that identify main content and boilerplate.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot "
    "footer header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply search share side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)


@dataclass(eq=False)
class Element:
    """An HTML element with its label (``mark``), non-link text length, block count and flags."""

    tag: str
    parent: Element | None
    mark: int = UNMARKED
    is_unseen: bool = False
    is_linked: bool = False
    is_inline: bool = False
    prose: int = 0
    n_blocks: int = 0
    has_landmark: bool = False

    def __post_init__(self) -> None:
        self.box = self.parent.box if self.is_inline else self

    @property
    def container(self) -> Element:
        """The nearest block-level ancestor, or the element itself if it is the root."""
        return self.parent.box if self.parent else self


@dataclass(frozen=True)
class Block:
    """The text between block-level tags, with its link density (``link_share``)."""

    text: str
    link_share: float
    element: Element

    @property
    def container(self) -> Element:
        """The element that groups this block with the other blocks of the same passage."""
        element = self.element
        parent = self.element.container
        acts_as_paragraph = element.n_blocks == 1 and parent.tag not in LAYOUT_TAGS
        return parent if element.tag in PARAGRAPH_TAGS or acts_as_paragraph else element


def parse_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in order, with entities decoded and whitespace collapsed.

    Elements inherit their ancestors' labels, and boilerplate takes precedence over content. The
    boilerplate label is ignored on wrappers: elements that contain a ``main`` or ``h1`` element
    and most of the page's non-link text.
    """
    parser = _BlockParser()
    parser.feed(html.replace("<![", "<!"))
    # Do not flush a truncated page's incomplete trailing tag or comment as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    root, *descendants = parser.elements
    for element in reversed(descendants):
        element.parent.prose += element.prose
        element.parent.n_blocks += element.n_blocks
        element.parent.has_landmark |= element.has_landmark
    for element in descendants:
        is_wrapper = element.has_landmark and 2 * element.prose > root.prose
        is_article_header = (
            element.tag == "header" and element.container.tag == "article"
        )
        inherited = element.parent.mark
        if element.mark == BOILERPLATE and (is_wrapper or is_article_header):
            element.mark = UNMARKED
        element.mark = (
            inherited if inherited == BOILERPLATE else element.mark or inherited
        )
    return parser.blocks


def _classify_element(tag: str, attributes: dict[str, str | None]) -> int:
    if tag in ("html", "body"):
        return UNMARKED
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    words = set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", attribute_text)))
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_WORDS:
        return BOILERPLATE
    return CONTENT if tag in CONTENT_TAGS or words & CONTENT_WORDS else UNMARKED


class _BlockParser(HTMLParser):
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", None)]
        self.path = self.elements[:]
        self.open_tags = Counter()
        self.blocks, self.pieces, self.linked = [], [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        mark = _classify_element(tag, attributes)
        style = (attributes.get("style") or "").replace(" ", "")
        is_hidden = (
            tag in SKIPPED_TAGS or "hidden" in attributes or "display:none" in style
        )
        is_inline = tag in SKIPPED_TAGS or tag in INLINE_TAGS and mark != BOILERPLATE
        if not is_inline:
            self.end_block()
        if tag in VOID_TAGS:
            return
        current_tag = self.path[-1].box.tag
        ends_paragraph = current_tag == "p" and not (is_inline or tag in INLINE_TAGS)
        if ends_paragraph or current_tag == tag and tag in IMPLICITLY_CLOSED_TAGS:
            self.handle_endtag(current_tag)
        parent = self.path[-1]
        is_linked = parent.is_linked or tag == "a" and "href" in attributes
        element = Element(
            tag, parent, mark, parent.is_unseen or is_hidden, is_linked, is_inline
        )
        element.has_landmark = tag in ("h1", "main")
        self.elements.append(element)
        self.path.append(element)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self.open_tags[tag] and closed_tag != tag:
            if not self.path[-1].is_inline:
                self.end_block()
            closed_tag = self.path.pop().tag
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self.path[-1].is_unseen:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.path[-1].is_linked else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            box = self.path[-1].box
            non_link_chars = max(len(text) - self.linked, 0)
            box.prose += non_link_chars
            box.n_blocks += 1
            self.blocks.append(Block(text, 1 - non_link_chars / len(text), box))
        self.pieces, self.linked = [], 0
