"""Parse an HTML page into text blocks, each with a word count, link density and markup context."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by their effect on text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
SIBLING_TAGS = frozenset("dd dt li td th tr".split())
BLOCK_TAGS = (HEADING_TAGS | BOILERPLATE_TAGS | SIBLING_TAGS).union(
    "address article blockquote body caption center details div dl fieldset figcaption figure hgroup hr main ol p pre"
    " section summary table ul".split()
)
# Keywords that commonly identify page sections in class, id, role and itemprop attributes.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe".split()
)
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
MAIN_CONTENT_KEYWORDS = frozenset("content main".split())
# Prefixes of class names that describe an element's layout or topic rather than its role.
MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

OUTSIDE, IN_MAIN, IN_ARTICLE = 0, 1, 2
WRAPPER_WORD_THRESHOLD = 50

# int() rejects strings with thousands of digits. Eight are enough to detect an out-of-range character reference.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class TextBlock(NamedTuple):
    """A block of text and its classification features.

    `furniture` (boilerplate) and `article` are inferred from the markup. `beside_article` is true when other text on
    the page has a stronger article signal.
    """

    text: str
    words: int
    link_density: float
    heading: bool
    furniture: bool
    article: int
    beside_article: bool = False


class _ElementScope(NamedTuple):
    """Parser state for an open element, including context inherited from its ancestors.

    `furniture` is the ID of the innermost boilerplate element, or 0 if there is none.
    """

    tag: str = ""
    block_tag: str = ""
    unseen: bool = False
    article: int = OUTSIDE
    furniture: int = 0
    in_header: bool = False


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks, self.pieces, self.linked = [], [], 0
        self.scopes = [_ElementScope()]
        self.open_tags = Counter()
        self.furniture_elements, self.titled = 0, set()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS and not self.scopes[-1].unseen:
            self.handle_endtag("p")
            if (
                self.scopes[-1].block_tag in SIBLING_TAGS - {"tr"}
                and tag in SIBLING_TAGS
            ):
                self.handle_endtag(self.scopes[-1].block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            scope = self._scope_of(tag, dict(attributes))
            if scope.furniture != self.scopes[-1].furniture:
                self.end_block()
            self.scopes.append(scope)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            if (
                self.scopes[-1].furniture != self.scopes[-2].furniture
                or self.scopes[-1].tag in BLOCK_TAGS
            ):
                self.end_block()
            closed_tag = self.scopes.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.scopes[-1].unseen:
            self.pieces.append(data)
            self.linked += len(data.split()) if self.open_tags["a"] else 0

    def end_block(self) -> None:
        if words := "".join(self.pieces).split():
            scope = self.scopes[-1]
            is_heading = scope.block_tag in HEADING_TAGS
            link_density = min(self.linked / len(words), 1.0)
            is_byline = scope.in_header and not is_heading
            block = TextBlock(
                " ".join(words),
                len(words),
                link_density,
                is_heading,
                is_byline,
                scope.article,
            )
            self.blocks.append((block, scope.furniture))
            if scope.block_tag == "h1":
                self.titled.add(scope.furniture)
        self.pieces, self.linked = [], 0

    def _scope_of(self, tag: str, attributes: dict[str, str | None]) -> _ElementScope:
        parent = self.scopes[-1]
        use_attributes = (
            attributes
            and tag not in ("html", "body", "main")
            and not self.open_tags["code"]
        )
        keywords = (
            _extract_attribute_keywords(attributes) | {tag} if use_attributes else {tag}
        )
        article_level = (
            IN_ARTICLE
            if keywords & ARTICLE_KEYWORDS
            else IN_MAIN if keywords & MAIN_CONTENT_KEYWORDS else OUTSIDE
        )
        boilerplate_matches = keywords & BOILERPLATE_KEYWORDS | {tag} & BOILERPLATE_TAGS
        # An article header is not all boilerplate: it contains the title as well as the byline.
        is_article_header = boilerplate_matches == {"header"} and (
            parent.article != OUTSIDE or article_level == IN_ARTICLE
        )
        is_hidden = "hidden" in attributes or "display:none" in (
            attributes.get("style") or ""
        ).replace(" ", "")
        is_boilerplate = bool(boilerplate_matches) and not is_article_header
        self.furniture_elements += is_boilerplate
        return _ElementScope(
            tag,
            tag if tag in BLOCK_TAGS else parent.block_tag,
            parent.unseen or is_hidden or tag in NON_TEXT_TAGS,
            max(parent.article, article_level if tag in BLOCK_TAGS else OUTSIDE),
            (
                self.furniture_elements
                if is_boilerplate
                else 0 if tag == "main" else parent.furniture
            ),
            parent.in_header or is_article_header,
        )


def parse_text_blocks(html: str) -> list[TextBlock]:
    """Return a page's text blocks in document order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    parser.end_block()
    word_counts = Counter()
    for block, element in parser.blocks:
        word_counts[element] += block.words
    # An element containing the title and most of the words is a page wrapper, even if its markup suggests boilerplate.
    wrappers = {
        0,
        *(
            element
            for element in parser.titled
            if word_counts[element]
            > max(word_counts.total() / 2, WRAPPER_WORD_THRESHOLD)
        ),
    }
    blocks = [
        block if element in wrappers else block._replace(furniture=True)
        for block, element in parser.blocks
    ]
    max_article_level = max(
        (
            block.article
            for block in blocks
            if not block.furniture and block.link_density < 1
        ),
        default=OUTSIDE,
    )
    return [
        (
            block._replace(beside_article=True)
            if block.article < max_article_level
            else block
        )
        for block in blocks
    ]


def _extract_attribute_keywords(attributes: dict[str, str | None]) -> set[str]:
    values = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    ).split()
    section_names = " ".join(
        value for value in values if not value.startswith(MODIFIER_PREFIXES)
    )
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", section_names)}
