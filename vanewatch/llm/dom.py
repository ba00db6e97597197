"""A lenient HTML parser that builds a tree of block elements, with each run of inline content as a text leaf."""

import html
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count

TEXT = "#text"

# HTML tags, grouped by role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_NON_CONTENT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"})),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer header "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets".split()
)

_TAG_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?:[\s/][^>]*)?>", re.IGNORECASE)
    for tag in _NON_CONTENT_TAGS
}

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 100


@dataclass(eq=False, slots=True)
class Node:
    """A block element or text leaf.

    `names` holds an element's classes, id and role, and `is_furniture` flags hidden or boilerplate elements. Leaves
    have the tag `TEXT`; `link_chars` counts their characters inside links and `place` is their index in document order.
    """

    tag: str
    names: frozenset[str] = frozenset()
    is_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    place: int = 0


def parse(page: str) -> Node:
    """Parse HTML into a tree, skipping scripts, styles, controls and comments.

    Entities are decoded, and whitespace is trimmed and collapsed to single spaces.
    """
    builder = _TreeBuilder()
    pos = 0
    unclosed_tags = set()
    while match := _TAG_PATTERN.search(page, pos):
        builder.add_text(page[pos : match.start()])
        (closing_slash, tag, attributes), pos = match.groups(""), match.end()
        if (tag := tag.lower()) not in _NON_CONTENT_TAGS:
            builder.close(tag) if closing_slash else builder.open(tag, attributes)
        elif not (closing_slash or attributes.endswith("/") or tag in unclosed_tags):
            if end_match := _END_TAG_PATTERNS[tag].search(page, pos):
                pos = end_match.end()
            else:
                unclosed_tags.add(tag)
                pos = len(page) if tag in _RAW_TEXT_TAGS else pos
    builder.add_text(page[pos:])
    builder.end_leaf()
    return builder.root


class _TreeBuilder:
    def __init__(self):
        self.root, self._places = Node("body"), count()
        self._open = [self.root]
        self._parts = []
        self._link_chars = 0
        self._in_link = False
        # Tag of the inline element whose text is being skipped, repeated once per nesting level of that tag.
        self._muted: list[str] = []

    def add_text(self, source: str) -> None:
        if source and not self._muted:
            self._parts.append(text := html.unescape(source))
            self._link_chars += len(text.strip()) * self._in_link

    def end_leaf(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self._open[-1].children.append(
                    Node(
                        TEXT, text=text, link_chars=link_chars, place=next(self._places)
                    )
                )
            self._parts, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_inline()
            if self._open[-1].tag == "p" or self._open[-1].tag in HEADINGS:
                self._close_from(len(self._open) - 1)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            del self._open[_MAX_DEPTH:]
            names, is_boilerplate = _parse_attributes(attributes)
            self._open[-1].children.append(
                node := Node(tag, names, is_boilerplate or tag in BOILERPLATE_TAGS)
            )
            self._open.append(node)
        elif tag in ("br", "hr"):
            self.end_leaf()
        elif tag not in _VOID_TAGS and tag not in ("", "html", "body"):
            self._in_link |= tag == "a" and "href" in attributes.lower()
            if (
                tag in self._muted
                or not self._muted
                and _parse_attributes(attributes)[1]
            ):
                self._muted.append(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_inline()
            self._close_nearest(HEADINGS if tag in HEADINGS else {tag})
        else:
            self._in_link &= tag != "a"
            if tag in self._muted:
                self._muted.pop()

    def _end_inline(self) -> None:
        self.end_leaf()
        self._muted.clear()

    def _close_nearest(
        self, tags: set[str], scope_tags: set[str] = frozenset()
    ) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return self._close_from(depth)
            if self._open[depth].tag in scope_tags:
                return

    def _close_from(self, depth: int) -> None:
        del self._open[depth:]
        self._in_link = False


@lru_cache(maxsize=4_096)
def _parse_attributes(source: str) -> tuple[frozenset[str], bool]:
    """Return an element's classes, id and role, and whether it is hidden or matches a boilerplate keyword."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    names = f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}"
    tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "").lower()
    )
    return frozenset(names.split()), bool(is_hidden or tokens & _BOILERPLATE_KEYWORDS)
