"""Parse a web page into text blocks, tolerating malformed HTML."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from html import unescape
from itertools import takewhile
from operator import attrgetter

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain or structure body text. Their blocks belong to the enclosing container.
TEXT_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr "
    "ul".split()
)
CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu "
    "nav section summary".split()
)
BLOCK_TAGS = TEXT_TAGS | CONTAINER_TAGS
# List items, table cells and code, whose text is not necessarily prose.
LISTING_TAGS = frozenset("caption code dd dt li pre td th".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps each start tag to the elements with optional end tags that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate that is never part of an article, matched by tag, ARIA role, or class or id keyword.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object select svg template "
    "video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies copyright "
    "disclaimer disqus footer gdpr menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply respond share sidebar signup social subscribe widget".split()
)
# These also apply to inline elements, where a name like "comment" may just be syntax highlighting.
ADVERT_NAMES = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored".split()
)
HEADER_NAMES = frozenset("header masthead".split())
# Exact class names and ids that content management systems use for the article.
ARTICLE_NAMES = frozenset(
    "article article-body article-content articlebody entry-content post post-body post-content "
    "story story-body".split()
)

# Matches comments, raw text elements, tags and declarations. An unclosed one extends to the end of
# the page, so no page is scanned twice.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title)(?![^\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Classes such as has-sidebar or tag-social are modifiers and do not identify the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?:category|has|no|tag|with)-\S*")
_LETTERS = re.compile("[a-z]+")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Place:
    """An HTML element and the context it inherits from its ancestors.

    ``end`` is the exclusive end index of its blocks in the page. ``container`` and ``article`` are
    the IDs of the innermost such elements, and ``box`` is that of the innermost container or table
    cell; 0 means none. Containers with the same parent, tag and class share a ``family``. An
    element is ``suspect`` if only its name, or being a form, suggests that it is boilerplate
    (``furniture``). ``listing`` is the ID of the innermost list item, table cell or code element.
    """

    tag: str = ""
    parent: "Place | None" = field(default=None, repr=False)
    end: int = 0
    block_tag: str = "body"
    container: int = 0
    box: int = 0
    family: tuple = ()
    article: int = 0
    listing: int = 0
    in_main: bool = False
    in_header: bool = False
    in_link: bool = False
    furniture: bool = False
    suspect: bool = False

    @property
    def is_shown(self) -> bool:
        """Whether text here can be article content. In an article's header, only the title can."""
        is_title = (self.article or self.in_main) and self.block_tag in HEADINGS
        return not (self.furniture or self.suspect or self.in_header and not is_title)

    def outwards(self) -> Iterator["Place"]:
        """Yield this element and its ancestors, up to the document root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(frozen=True, slots=True)
class Block:
    """The text between two block-level tags, with whitespace collapsed."""

    text: str
    link_density: float
    place: Place


class _BlockParser:
    """Consumes the tags and text of one page and collects its ``blocks``."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Place()]
        self._open_tags = Counter()
        self._elements = 0
        self._texts: list[str] = []
        self._place: Place | None = None
        self._link_chars = 0
        self._after_break = False
        self._seen_title = False

    def open(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br" and not self._after_break:
            self._texts.append(" ")
            self._after_break = True
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.close(open_tag)
        elif tag == "a":
            self.close("a")
        if tag not in VOID_TAGS:
            self._open.append(self._enter(tag, attributes))
            self._open_tags[tag] += 1

    def _enter(self, tag: str, attributes: dict[str, str]) -> Place:
        self._elements += 1
        parent = self._open[-1]
        element = replace(parent, tag=tag, parent=parent)
        role = attributes.get("role", "")
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "itemprop")
        )
        words = _LETTERS.findall(_DESCRIPTIVE_CLASS.sub("", names))
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )

        element.in_link |= tag == "a" and "href" in attributes
        # Treat a nested article as a comment on the enclosing one.
        element.furniture |= tag == "article" and self._open_tags[tag] > 0
        element.furniture |= (
            is_hidden or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES
        )
        element.suspect |= tag not in ("html", "body") and not ADVERT_NAMES.isdisjoint(
            words
        )
        if tag in BLOCK_TAGS:
            element.block_tag = tag
            element.in_header |= tag == "header" or not HEADER_NAMES.isdisjoint(words)
            element.suspect |= tag == "form" or not BOILERPLATE_NAMES.isdisjoint(words)
        if tag in LISTING_TAGS:
            element.listing = self._elements
        if tag in CONTAINER_TAGS or tag == "td":
            element.box = self._elements
        if tag in CONTAINER_TAGS:
            element.container = self._elements
            element.family = (parent.container, tag, attributes.get("class"))
            if tag == "article" or not (
                element.article or ARTICLE_NAMES.isdisjoint(names.split())
            ):
                element.article = self._elements

        is_main = tag == "main" or role == "main"
        element.in_main |= is_main
        if is_main or tag == "h1" and element.article and not self._seen_title:
            self._clear_wrappers(element)
        return element

    def _clear_wrappers(self, element: Place) -> None:
        """Clear ``suspect`` on a main or title element and its ancestors, which are only wrappers."""
        for wrapper in (
            element,
            *takewhile(attrgetter("suspect"), reversed(self._open)),
        ):
            wrapper.suspect = False

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                self._open[-1].end = len(self.blocks)
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if data and element.is_shown:
            self._texts.append(data)
            if not data.isspace():
                self._place, self._after_break = self._place or element, False
                self._link_chars += (
                    len(" ".join(data.split())) if element.in_link else 0
                )

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(text, self._link_chars / len(text), self._place))
            self._seen_title |= self._place.block_tag == "h1"
        self._texts, self._place, self._link_chars, self._after_break = (
            [],
            None,
            0,
            False,
        )

    def end_page(self) -> None:
        self.end_block()
        for element in self._open:
            element.end = len(self.blocks)


def _parse_attributes(markup: str) -> dict[str, str]:
    """Parse attributes into lowercase names and values. A value commentList becomes comment-list."""
    return {
        name.lower(): _CAMEL_CASE_BOUNDARY.sub("-", value.strip("\"'")).lower()
        for name, value in _ATTRIBUTE.findall(markup)
    }


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, excluding those marked up as boilerplate.

    A single line break counts as a space, and two consecutive line breaks end a block.
    """
    html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
    parser, offset = _BlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(unescape(html[offset : markup.start()]))
        offset = markup.end()
        tag = (markup["tag"] or "").lower()
        raw_attributes = markup["rest"]
        if tag and not markup["end"]:
            parser.open(tag, _parse_attributes(raw_attributes))
        if tag and (markup["end"] or raw_attributes[-2:] in ("/", " /", '"/', "'/")):
            parser.close(tag)
    parser.add_text(unescape(html[offset:]))
    parser.end_page()
    return parser.blocks
