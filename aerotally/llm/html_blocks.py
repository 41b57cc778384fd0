"""Parse a web page into text blocks annotated with markup metadata.

Like a browser, the parser tolerates malformed HTML: elements may be unclosed, unmatched end tags are
ignored, and a ``<`` that does not start a tag is treated as text. Run time is linear in page length.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Region types inferred from markup. An article may be nested in a FRAME, as when a form or a
# "sidebar-layout" wraps the page, but never in an ASIDE.
UNMARKED = "unmarked"
CONTENT = "content"
ARTICLE = "article"
FRAME = "frame"
ASIDE = "aside"

LINEAGE_DEPTH = 8

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to (open elements it implicitly closes, containers that limit its scope).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}

REGION_OF_TAG = {
    "article": ARTICLE,
    "main": CONTENT,
    "header": FRAME,
    "form": FRAME,
    "nav": ASIDE,
    "menu": ASIDE,
    "aside": ASIDE,
    "footer": ASIDE,
    "dialog": ASIDE,
}
# Keywords matched against an element's class, id or role.
ASIDE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog breadcrumb
    breadcrumbs byline comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion disqus foot footer gdpr meta modal newsletter notice notices pager
    pagination popup promo promotion recommended related replies reply respond responses share
    sharing signup social sponsor sponsored subscribe tags teaser teasers""".split()
)
FRAME_WORDS = frozenset(
    """aside banner form header login masthead menu menus nav navbar navigation rail search side
    sidebar toolbar topbar widget widgets""".split()
)
ARTICLE_WORDS = frozenset("article entry post story".split())
CONTENT_WORDS = frozenset("content main".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}
        (?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Classes such as "has-sidebar" or "tag-social" describe an element's state or topic, not its role.
NON_SEMANTIC_CLASS = re.compile(r"\S*\b(?:has|with|no|is|tag|category)[-_]\S*")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """A span of text between block-level tags.

    ``lineage`` holds the IDs of the block's element and its nearest ancestors. ``article`` is the ID
    of the nearest enclosing article element, or 0 if there is none.
    """

    text: str
    link_share: float
    tag: str
    region: str
    lineage: tuple[int, ...]
    article: int


@dataclass(slots=True)
class _Element:
    """An open element and the properties inherited by its direct text nodes."""

    tag: str
    region: str = UNMARKED
    unread: bool = False
    linked: bool = False
    article: int = 0
    block_tag: str = "body"
    lineage: tuple[int, ...] = (0, -1)


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with HTML entities decoded and whitespace collapsed."""
    parser, position = _ParserState(), 0
    for match in MARKUP.finditer(html):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, element_id=position)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.blocks


class _ParserState:
    """Parser state for one page: the stack of open elements and the current block buffer."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.stack = [_Element("")]
        self.depths: dict[str, list[int]] = {}
        self.parts: list[str] = []
        self.characters: Counter[bool] = Counter()
        self.home, self.longest_part = self.stack[0], 0

    def add_text(self, raw_text: str) -> None:
        element = self.stack[-1]
        if element.unread:
            return
        text = unescape(raw_text)
        self.parts.append(text)
        length = len(text.strip())
        self.characters[element.linked] += length
        if length > self.longest_part:
            self.home, self.longest_part = element, length

    def end_block(self) -> None:
        if self.longest_part:
            text = " ".join("".join(self.parts).split())
            element = self.home
            link_density = self.characters[True] / self.characters.total()
            metadata = (
                element.block_tag,
                element.region,
                element.lineage,
                element.article,
            )
            self.blocks.append(Block(text, link_density, *metadata))
            self.characters.clear()
        self.parts, self.longest_part = [], 0

    def open(self, tag: str, attributes: str, element_id: int) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag != "br":
                self._unwind_to(self._depth("p"))
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0) for tags in IMPLIED_END_TAGS[tag]
            )
            self._unwind_to(close_depth if close_depth > scope_depth else 0)
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            return

        parent = self.stack[-1]
        keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else (frozenset(), False)
        )
        if tag in ("html", "body"):
            keywords, is_hidden = frozenset(), False
        block_context = (tag, (element_id, *parent.lineage[: LINEAGE_DEPTH - 1]))
        self.depths.setdefault(tag, []).append(len(self.stack))
        self.stack.append(
            _Element(
                tag,
                _classify_region(parent.region, tag, keywords),
                parent.unread or is_hidden or tag in SKIPPED_TAGS,
                parent.linked or (tag == "a" and "href" in attributes.lower()),
                element_id if tag == "article" else parent.article,
                *(block_context if is_block else (parent.block_tag, parent.lineage)),
            )
        )

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        depth = self._depth(tag)
        # The end tag of a formatting element left open earlier must not close a later block.
        in_same_block = self.stack[depth].lineage is self.stack[-1].lineage
        if tag in BLOCK_TAGS or tag == "a" or self.stack[depth].unread or in_same_block:
            self._unwind_to(depth)

    def _depth(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        depths = self.depths.get(tag)
        return depths[-1] if depths else 0

    def _unwind_to(self, depth: int) -> None:
        while 0 < depth < len(self.stack):
            self.depths[self.stack.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's role keywords and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    roles = " ".join(name for name in names if not NON_SEMANTIC_CLASS.match(name))
    is_hidden = "hidden" in values or bool(HIDDEN_STYLE.search(values.get("style", "")))
    return frozenset(word.lower() for word in NAME_WORD.findall(roles)), is_hidden


def _classify_region(parent_region: str, tag: str, keywords: frozenset[str]) -> str:
    tag_region = REGION_OF_TAG.get(tag)
    if parent_region == ASIDE or tag_region == ASIDE or keywords & ASIDE_WORDS:
        return ASIDE
    if tag_region == ARTICLE or (tag_region == CONTENT and parent_region != ARTICLE):
        return tag_region
    if tag_region == FRAME or keywords & FRAME_WORDS:
        # An article's header contains its headline as well as minor metadata such as the date.
        is_article_header = parent_region == ARTICLE and (
            tag == "header" or "header" in keywords
        )
        return UNMARKED if is_article_header else FRAME
    if parent_region != FRAME and keywords & ARTICLE_WORDS:
        return ARTICLE
    if parent_region == UNMARKED and keywords & CONTENT_WORDS:
        return CONTENT
    return parent_region
