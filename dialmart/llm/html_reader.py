"""Parse possibly malformed HTML into a flat list of text blocks and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Inline tags do not break a text block, void tags have no content, and raw-text and non-text tags have no visible text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# These elements are implicitly closed by the next start tag with the same name.
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Tag names and class, id or role tokens that identify main content and boilerplate.
ARTICLE_MARKERS = frozenset("article entry post story".split())
CONTENT_MARKERS = ARTICLE_MARKERS | {"content", "main"}
BOILERPLATE_MARKERS = frozenset(
    "ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog discussion foot footer form header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar social sponsor "
    "sponsored subscribe widget".split()
)

# Every alternative can also terminate at end of input, so malformed markup is consumed once and never rescanned.
_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_DISPLAY_NONE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_RE = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element spanning the text blocks in the range [`start`, `stop`).

    `block_name` is the nearest block-level tag and `article` the nearest article element, among this
    element and its ancestors. `kind` is the (tag, class) pair, which identifies similarly styled elements.
    """

    def __init__(self, tag: str, attributes: str = "", parent: "Element | None" = None):
        attr_values = {
            key.lower(): value for key, value in _ATTRIBUTE_RE.findall(attributes)
        }
        markers = {tag}
        if attr_values and tag not in ("html", "body", "h1"):
            marker_text = _STATE_CLASS_RE.sub(
                "",
                " ".join(attr_values.get(key, "") for key in ("class", "id", "role")),
            )
            markers.update(word.lower() for word in _NAME_WORD_RE.findall(marker_text))
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attr_values
            or _DISPLAY_NONE_RE.search(attr_values.get("style", ""))
        )
        self.name = tag
        self.parent = parent
        self.kind = (tag, attr_values.get("class"))
        self.start = self.stop = 0
        self.is_furniture = bool(markers & BOILERPLATE_MARKERS)
        self.is_content = bool(markers & CONTENT_MARKERS)
        self.is_unseen = bool(is_hidden or (parent and parent.is_unseen))
        self.is_link = (tag == "a" and "href" in attr_values) or bool(
            parent and parent.is_link
        )
        self.block_name = parent.block_name if tag in INLINE_TAGS else tag
        is_article = tag in ("article", "main") or bool(
            markers & ARTICLE_MARKERS and not self.is_furniture
        )
        self.article = self if is_article else parent and parent.article

    def cover(self, start: int, stop: int) -> None:
        """Extend the element's block range to include [`start`, `stop`)."""
        if start < stop:
            self.start, self.stop = min(self.start, start) if self.stop else start, max(
                self.stop, stop
            )


@dataclass(slots=True)
class TextBlock:
    """Contiguous text between block-level tags, with the `element` that contains its longest fragment."""

    text: str
    words: int
    link_density: float
    element: Element


def parse_page(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return a page's visible text blocks and its elements, both in document order. The first element is the root."""
    parser = _PageParser()
    parser.read(html)
    for block_idx, block in enumerate(parser.blocks):
        block.element.cover(block_idx, block_idx + 1)
    for element in parser.elements[:0:-1]:
        element.parent.cover(element.start, element.stop)
    return parser.blocks, parser.elements


class _PageParser:
    """A single-pass, linear-time HTML parser that tolerates unclosed and unmatched tags."""

    def __init__(self):
        self.elements, self.blocks = [Element("")], []
        self._open = self.elements[:]
        self._open_names = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP_RE.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                position = (
                    position
                    if attributes.endswith("/")
                    else _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
                )
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._close_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            self._pieces.append(
                (unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text)), self._open[-1])
            )

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._close_block()
            if tag != "br":
                self._end("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self._end(tag)
        if (
            tag in VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        element = Element(tag, attributes, self._open[-1])
        self.elements.append(element)
        self._open.append(element)
        self._open_names[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS:
            self._close_block()
        closed_tag = None
        while self._open_names[tag] and closed_tag != tag:
            closed_tag = self._open.pop().name
            self._open_names[closed_tag] -= 1

    def _close_block(self) -> None:
        if self._pieces and (
            words := "".join(text for text, _ in self._pieces).split()
        ):
            link_word_count = sum(
                len(text.split()) for text, element in self._pieces if element.is_link
            )
            _, element = max(
                self._pieces, key=lambda fragment: len(fragment[0].strip())
            )
            self.blocks.append(
                TextBlock(
                    " ".join(words),
                    len(words),
                    min(link_word_count / len(words), 1.0),
                    element,
                )
            )
        self._pieces = []
