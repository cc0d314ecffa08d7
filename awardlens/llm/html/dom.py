"""Lenient, linear-time HTML parser that builds a tree of block elements.

The text between two block boundaries forms one leaf. Inline markup does not become a node unless it
is an *inset*: content that may be unrelated to the surrounding text, such as an ad within a
sentence. An inset splits its block into several leaves.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from operator import attrgetter

from awardlens.llm.html.markers import TEXT_NODE_TAG, is_inset

# Tags grouped by their HTML layout and parsing rules.
BLOCK_TAGS = frozenset(
    """address article aside audio blockquote button canvas caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav object ol p pre
    search section select summary svg table tbody td template tfoot th thead tr ul video""".split()
)
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
NON_TEXT_TAGS = frozenset("audio canvas object select svg template video".split())
# Void elements and document-level elements.
NON_INSET_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"? | '[^']*+'?)?)*+) (?:>|\Z)
           | !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*")


@dataclass(slots=True)
class Node:
    """An element, or a text leaf in block number ``block``. ``parent`` is an earlier index in the page's node list."""

    tag: str
    parent: int
    attributes: str = ""
    text: str = ""
    link_chars: int = 0
    block: int = 0


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root that represents the body."""
    builder = _TreeBuilder()
    for tag, is_end_tag, content in _tokenize(html):
        if tag == TEXT_NODE_TAG:
            builder.add_text(content)
        elif is_end_tag:
            builder.close(tag)
        else:
            builder.open(tag, content)
    builder.end_text()
    return builder.nodes


def get_block_texts(nodes: Iterable[Node]) -> list[str]:
    """Concatenate the text of the given nodes by block, collapsing whitespace."""
    blocks = groupby((node for node in nodes if node.text), attrgetter("block"))
    return [
        " ".join("".join(leaf.text for leaf in leaves).split()) for _, leaves in blocks
    ]


def _tokenize(html: str) -> Iterator[tuple[str, bool, str]]:
    """Yield ``(tag, is_end_tag, attributes or text)``, skipping comments and raw text content such as scripts."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            yield TEXT_NODE_TAG, False, html[pos : match.start()]
        slash, tag, attributes = match.groups()
        pos = match.end()
        if tag and (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS and not slash:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
        elif tag:
            yield tag, bool(slash), attributes
    yield TEXT_NODE_TAG, False, html[pos:]


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return unescape(
            _NUMERIC_CHARREF_PATTERN.sub(
                lambda match: f"&#0{match[1]}" if match[0] != "&#" else "&#", text
            )
        )


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", 0)]
        self._stack = [0]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._text: list[str] = []
        self._link_chars = self._unreadable = self._block = 0
        # Maps the depth of each open inset to the number of open non-inset elements with the same tag inside it.
        self._nested: dict[int, int] = {}
        self._link_depth: int | None = None

    def add_text(self, text: str) -> None:
        if not self._unreadable:
            self._text.append(text := _decode_entities(text))
            self._link_chars += 0 if self._link_depth is None else len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in NON_TEXT_TAGS:
            if not attributes.endswith("/"):
                self._push(tag, attributes)
        elif tag in BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            self._push(tag, attributes)
        elif tag == "br":
            self._text.append(" ")
        elif tag == "hr":
            self._end_block()
        elif (
            tag not in NON_INSET_TAGS
            and not attributes.endswith("/")
            and is_inset(tag, attributes)
        ):
            self._nested[len(self._stack)] = 0
            self._push(tag, attributes)
        elif self._nested and (depth := self._depths[tag][-1]):
            self._nested[depth] += 1
        if tag == "a":
            self._link_depth = (
                len(self._stack) if "href" in attributes.lower() else None
            )

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        depth = (
            self._innermost(HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._depths[tag][-1]
        )
        if self._nested.get(depth):
            self._nested[depth] -= 1
        elif depth or tag == "p":
            self.end_text()
            self._close_from(depth)
            if tag in BLOCK_TAGS and tag not in NON_TEXT_TAGS:
                self._end_block()

    def end_text(self) -> None:
        """Flush buffered text to a leaf. Whitespace at either end is kept as one space, as the block may continue."""
        text = "".join(self._text)
        last_node = self.nodes[-1]
        if normalized := " ".join(text.split()):
            padded = f"{' ' * text[0].isspace()}{normalized}{' ' * text[-1].isspace()}"
            self.nodes.append(
                Node(
                    TEXT_NODE_TAG,
                    self._stack[-1],
                    "",
                    padded,
                    min(self._link_chars, len(normalized)),
                    self._block,
                )
            )
        elif (
            text
            and last_node.text
            and last_node.block == self._block
            and not last_node.text.endswith(" ")
        ):
            last_node.text += " "
        self._text, self._link_chars = [" "] if text and not normalized else [], 0

    def _end_block(self) -> None:
        self.end_text()
        self._block += not self._unreadable

    def _push(self, tag: str, attributes: str) -> None:
        self.end_text()
        self.nodes.append(Node(tag, self._stack[-1], attributes))
        self._depths[tag].append(len(self._stack))
        self._stack.append(len(self.nodes) - 1)
        self._unreadable += tag in NON_TEXT_TAGS

    def _close_implied(self, tag: str) -> None:
        if (
            self.nodes[self._stack[-1]].tag == "p"
            or tag == "p"
            and self._is_in_paragraph()
        ):
            self._close_from(self._depths["p"][-1])
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            self._close_from(close_depth if close_depth > scope_depth else 0)

    def _is_in_paragraph(self) -> bool:
        """Return whether the current element is an unclosed inset directly inside a paragraph."""
        return (
            len(self._stack) - 1 in self._nested
            and self.nodes[self._stack[-2]].tag == "p"
        )

    def _innermost(self, tags: tuple[str, ...]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        return max([self._depths[tag][-1] for tag in tags])

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            tag = self.nodes[self._stack.pop()].tag
            self._depths[tag].pop()
            self._nested.pop(len(self._stack), None)
            self._unreadable -= tag in NON_TEXT_TAGS
        if self._link_depth is not None and self._link_depth > len(self._stack):
            self._link_depth = None
