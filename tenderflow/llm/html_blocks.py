"""Segment HTML pages into text blocks annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# How strongly the markup identifies an element as main content, from weakest to strongest.
UNDECLARED, NAMED_CONTENT, MAIN, ARTICLE = range(4)

_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hr html legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Elements that are implicitly closed by the next start tag from this set.
_OPTIONAL_END_TAGS = frozenset("dd dt li td th".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    """alert aside banner breadcrumb breadcrumbs byline comment commentlist comments consent cookie
    cookies copyright disclaimer discussion disqus foot footer gdpr header login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply respond share sharing side sidebar signup social sponsor subscribe tags toolbar topbar
    widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_QUALIFIED_CLASS = re.compile(r"(?:(?<!\S)(?:category|tag)|\b(?:has|no|with))[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the block indices from ``first`` to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None" = None
    first: int = 0
    end: int = 0
    block: "Element | None" = None
    article: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_closed: bool = False
    may_wrap_article: bool = False
    declared: int = UNDECLARED
    length: int = 0
    holds_main: bool = False
    holds_article: bool = False
    holds_title: bool = False


@dataclass
class Block:
    """Text rendered as one paragraph, with its innermost enclosing block-level element."""

    text: str
    link_density: float
    element: Element


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but HTMLParser fails on unknown ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._page = self._top = Element("body")
        self._page.block = self._page
        self._elements: list[Element] = []
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS and not self._top.is_unseen:
            self._end_block()
            current_tag = self._top.block.tag
            if current_tag == "p" or (
                current_tag in _OPTIONAL_END_TAGS and tag in _OPTIONAL_END_TAGS
            ):
                self.handle_endtag(current_tag)
        if tag in _VOID_TAGS:
            return
        parent = self._top
        element = self._top = Element(tag, parent, len(self.blocks))
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.article = element if tag == "article" else parent.article
        element.is_unseen = parent.is_unseen or tag in _INVISIBLE_TAGS
        element.is_link = parent.is_link
        _classify_element(element, {name: value or "" for name, value in attrs})
        self._elements.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._top.tag != tag:
                self._close_top()
            self._top.is_closed = True
            self._close_top()
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._top.is_unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._top.is_link:
                self._linked += len(" ".join(data.split()))

    def close(self) -> None:
        super().close()
        while self._top is not self._page:
            self._close_top()
        self._end_block()
        self._page.end = len(self.blocks)
        for element in self._elements:
            is_boilerplate = element.is_furniture and not _wraps_article(
                element, self._page
            )
            element.is_furniture = is_boilerplate or element.parent.is_furniture
            element.declared = max(element.declared, element.parent.declared)

    def _line_break(self) -> None:
        """Treat a single <br> as a space and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _close_top(self) -> None:
        element, parent = self._top, self._top.parent
        if element.block is element and not parent.is_unseen:
            self._end_block()
        element.end = len(self.blocks)
        parent.length += element.length
        parent.holds_main |= element.holds_main or element.declared == MAIN
        parent.holds_article |= element.holds_article or element.declared == ARTICLE
        parent.holds_title |= element.holds_title or element.tag == "h1"
        self._open_tags[element.tag] -= 1
        self._top = parent

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._linked / len(text), self._top.block)
                )
                self._top.block.length += len(text)
            self._pieces, self._linked = [], 0


def _classify_element(element: Element, attributes: dict[str, str]) -> None:
    tag, role = element.tag, attributes.get("role")
    if tag in ("html", "body"):
        return
    keywords = set()
    if attributes:
        class_and_id = _QUALIFIED_CLASS.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        keywords = set(map(str.lower, _NAME_PART.findall(class_and_id)))
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        element.is_unseen |= is_hidden or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )

    has_boilerplate_keyword = not keywords.isdisjoint(_BOILERPLATE_WORDS)
    if tag not in _BLOCK_TAGS:
        element.is_unseen |= not keywords.isdisjoint(_ADVERT_WORDS)
        # Inline boilerplate other than ads counts towards the block's link density.
        element.is_link |= has_boilerplate_keyword or "href" in attributes
        return
    is_landmark = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    if tag == "main" or role == "main":
        element.declared, has_boilerplate_keyword = MAIN, False
    elif tag == "article" or attributes.get("itemprop") == "articleBody":
        element.declared = ARTICLE
    elif not keywords.isdisjoint(_CONTENT_WORDS):
        element.declared = NAMED_CONTENT
    element.is_furniture = is_landmark or has_boilerplate_keyword or tag == "form"
    element.is_header = tag == "header" or "header" in keywords
    element.may_wrap_article = not is_landmark


def _wraps_article(element: Element, page: Element) -> bool:
    """Check whether apparent boilerplate encloses the main content, as a wrapper or unclosed tag."""
    has_most_content = element.holds_article or 2 * element.length > page.length
    may_wrap = element.may_wrap_article or not element.is_closed
    return element.holds_main or (may_wrap and element.holds_title and has_most_content)
