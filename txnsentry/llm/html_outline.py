"""Parse a possibly malformed HTML page into block elements and their text.

Inline markup is flattened into the surrounding text, and content that a browser does not render as text is dropped.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# HTML tags grouped by parsing behavior.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header hgroup main menu nav section "
    "summary table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Start tag -> (tags it implicitly closes, scope boundary tags). Elements outside the nearest boundary stay open.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Tags, ARIA roles and class/id keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Element:
    """A block element. ``parent`` is an index into ``Outline.elements``, where parents precede their children."""

    tag: str
    parent: int
    signature: str = ""
    is_furniture: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    children: list[int] = field(default_factory=list)


@dataclass(slots=True)
class Outline:
    """A page's elements, body first, and its text blocks as (element index, text) pairs in document order."""

    elements: list[Element]
    blocks: list[tuple[int, str]]


def parse_outline(html: str) -> Outline:
    """Parse a full page, decoding character references and collapsing whitespace within each block."""
    builder, position = _OutlineBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag not in _RAW_TEXT_END_PATTERNS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _OutlineBuilder:
    """Builds an outline from tags and text. Unmatched end tags are ignored, and missing ones are inferred."""

    def __init__(self) -> None:
        self.page = Outline([Element("body", -1)], [])
        self.open = [("body", 0)]
        self.depths: dict[str, list[int]] = {}
        self.pending: list[str] = []
        self.n_link_chars = 0
        self.link_depth = 0
        self.unseen_tag, self.unseen_open = "", Counter()

    def add_text(self, raw: str) -> None:
        if not self.unseen_tag:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw)) if "&" in raw else raw
            )
            self.pending.append(text)
            self.n_link_chars += len(text) if self.link_depth else 0

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            element_index = self.open[-1][1]
            self.page.blocks.append((element_index, text))
            self.page.elements[element_index].n_chars += len(text)
            self.page.elements[element_index].n_link_chars += min(
                len(text), self.n_link_chars
            )
        self.pending, self.n_link_chars = [], 0

    def start(self, tag: str, raw_attributes: str) -> None:
        if self.unseen_tag:
            self.unseen_open[tag] += not raw_attributes.endswith("/")
        elif tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
        elif tag not in ("html", "head", "body"):
            attributes = {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            if tag in _NON_TEXT_TAGS or (attributes and _is_hidden(attributes)):
                if not raw_attributes.endswith("/"):
                    self.unseen_tag, self.unseen_open = tag, Counter([tag])
            elif tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
                self._open_block(tag, attributes)
            elif tag == "a" and "href" in attributes:
                self.link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if self.unseen_tag and self.unseen_open[tag]:
            self.unseen_open[tag] -= 1
            self.unseen_tag = (
                self.unseen_tag if self.unseen_open[self.unseen_tag] else ""
            )
        elif self.depths.get(tag):
            self.unseen_tag = ""
            self._close_from(self.depths[tag][-1])
        elif tag == "a":
            self.link_depth = 0
        elif tag in ("p", "br"):
            self.end_block()

    def _open_block(self, tag: str, attributes: dict[str, str]) -> None:
        self.end_block()
        if self.open[-1][0] == "p" or (
            tag in PROSE_TAGS and self.open[-1][0] in HEADINGS
        ):
            self._close_from(len(self.open) - 1)
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        element = _make_element(tag, attributes, self.open[-1][1])
        # Per the HTML standard, a nested article is related content, such as a user comment.
        element.is_furniture |= tag == "article" and bool(self.depths.get(tag))
        self.page.elements[element.parent].children.append(len(self.page.elements))
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append((tag, len(self.page.elements)))
        self.page.elements.append(element)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths.get(tag)], default=0
        )

    def _close_from(self, depth: int) -> None:
        self.end_block()
        while len(self.open) > depth:
            self.depths[self.open.pop()[0]].pop()
        if self.link_depth > depth:
            self.link_depth = 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _make_element(tag: str, attributes: dict[str, str], parent: int) -> Element:
    if not attributes:
        return Element(tag, parent, tag, tag in _BOILERPLATE_TAGS)
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    words = sorted({word.lower() for word in _NAME_WORD_PATTERN.findall(class_and_id)})
    role = attributes.get("role", "").lower()
    # Heading IDs are usually generated from the heading text, so they don't indicate boilerplate.
    has_boilerplate_name = tag not in HEADINGS and not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or has_boilerplate_name
    )
    return Element(
        role if role in ("article", "main") else tag,
        parent,
        ".".join([tag, *words]),
        is_boilerplate,
    )
