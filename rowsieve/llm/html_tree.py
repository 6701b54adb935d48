"""Parse HTML into elements and text blocks in document order, tolerating unclosed and unmatched tags."""

from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain a single paragraph of text.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
# Elements that start and end a block of text.
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup hr html main "
    "menu nav ol section table tbody td tfoot th thead tr ul".split()
)

# Elements without content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, fallback content or form controls rather than body text.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}


@dataclass(eq=False)
class Element:
    """An HTML element. ``container`` is its nearest block-level ancestor, which may differ from ``parent``."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None" = None
    container: "Element | None" = None
    is_read: bool = True

    @property
    def block(self) -> "Element":
        return self if self.tag in BLOCK_TAGS else self.container


@dataclass(frozen=True)
class TextNode:
    """Text directly inside an element. Nodes with the same ``block_number`` belong to the same text block."""

    text: str
    element: Element
    block_number: int
    is_link: bool


def parse_page(html: str) -> tuple[list[Element], list[TextNode]]:
    """Return all elements in pre-order, and all readable text nodes with character references decoded."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    builder.close()
    return builder.elements, builder.pieces


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.current = Element("html", {})
        self.elements, self.pieces = [self.current], []
        self.open_elements: dict[str, list[Element]] = defaultdict(list)
        self.block_number = 0
        self.after_line_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self.block_number += 1
            while self.current.is_read and self.current.block.tag in (
                "p",
                *_IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self.handle_endtag(self.current.block.tag)
        elif tag == "a":
            self.handle_endtag("a")
        elif tag == "br":
            # A single <br> counts as whitespace. Two in a row start a new paragraph.
            self.block_number += self.after_line_break
            self.handle_data(" ")
            self.after_line_break = True
        if tag not in _VOID_TAGS:
            is_readable = self.current.is_read and tag not in _SKIPPED_TAGS
            self.current = Element(
                tag, dict(attrs), self.current, self.current.block, is_readable
            )
            self.elements.append(self.current)
            self.open_elements[tag].append(self.current)

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Formatting tags (``<b><p></b>``) never end a block."""
        if not self.open_elements[tag]:
            return
        target = self.open_elements[tag][-1]
        if (
            target.block is not self.current.block
            and tag not in BLOCK_TAGS
            and tag not in _SKIPPED_TAGS
            and tag != "a"
        ):
            return
        while self.current is not target.parent:
            self.open_elements[self.current.tag].pop()
            self.block_number += self.current.tag in BLOCK_TAGS
            self.current = self.current.parent

    def handle_data(self, data: str) -> None:
        if self.current.is_read:
            is_link = any(
                "href" in anchor.attributes for anchor in self.open_elements["a"]
            )
            self.pieces.append(TextNode(data, self.current, self.block_number, is_link))
            self.after_line_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The standard library parser raises an error on unknown keywords."""
        return self.parse_bogus_comment(i, report)
