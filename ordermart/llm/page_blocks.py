"""Parse a web page into a sequence of visible text blocks, each with its position in the DOM."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# In training pages, this attribute labels an element's text as main text (1) or boilerplate (0).
LABEL_ATTRIBUTE = "data-main-text"

# HTML tag categories: optional document structure, void elements, inline elements, and
# elements that are never rendered as text.
SKELETON_TAGS = frozenset(["html", "head", "body"])
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
INVISIBLE_TAGS = frozenset(
    """audio canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Open elements that each start tag implicitly closes. Any block element also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
NUM_BLOCK_FEATURES = 22

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])")
_NUM_ANCESTORS = 3


@dataclass(slots=True, eq=False)
class Element:
    """A DOM element with aggregated text statistics.

    ``names`` holds its tag and the words in its naming attributes; ``path`` also includes the
    names of its ancestors. Counts cover the whole subtree, except ``paragraph_chars``, which
    covers only the non-link text of direct children.
    """

    tag: str
    parent: Element | None
    names: frozenset[str]
    path: frozenset[str]
    depth: int = 0
    unseen: bool = False
    label: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    headlines: int = 0
    paragraph_chars: int = 0


@dataclass(slots=True)
class Block:
    """A block of visible text.

    ``leaf`` is the element containing its longest text node, and ``holder`` is the enclosing
    block element. ``valley`` is the depth of its lowest common ancestor with the previous block.
    """

    text: str
    holder: Element
    leaf: Element
    link_chars: int
    valley: int


class PageParser(HTMLParser):
    """Lenient HTML parser that closes unclosed elements and ignores unmatched end tags.

    If ``known`` is given, paths are restricted to those names, which bounds their size
    regardless of nesting depth.
    """

    def __init__(self, html: str, known: frozenset[str] | None = None):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._known = known
        self._title = ""
        self._root = Element("", None, frozenset(), frozenset())
        self._elements, self._open, self._holders = [], [self._root], [self._root]
        self._open_tags: Counter[str] = Counter()
        self._leaves: list[tuple[str, Element, bool]] = []
        self._valley = 0
        self.feed(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self.close()
        self._end_block()
        for element in reversed(self._elements):
            element.parent.blocks += element.blocks
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.headlines += element.headlines

    def measures(self) -> list[list[float]]:
        """Return ``NUM_BLOCK_FEATURES`` text, position and ancestor features for each block."""
        non_link_chars = max(self._root.chars - self._root.link_chars, 1)
        max_paragraph_chars = (
            max(element.paragraph_chars for element in [self._root, *self._elements])
            or 1
        )
        title = " ".join(self._title.split())
        rows, prev_depth = [], 0
        for block in self.blocks:
            text, element = block.text, block.holder
            features = [
                math.log(len(text)) / 4 - 1,
                block.link_chars / len(text),
                text[-1] in ".!?",
                len(text) > 3 and text[:40] in title,
                min(prev_depth - block.valley, 4) / 2,
                min(element.depth - block.valley, 4) / 2,
                (len(text) - block.link_chars) / non_link_chars,
            ]
            prev_depth = element.depth
            for _ in range(_NUM_ANCESTORS):
                element = element.parent or element
                features += [
                    (element.chars - element.link_chars) / non_link_chars,
                    element.link_chars / element.chars,
                    element.paragraph_chars / max_paragraph_chars,
                    element.blocks / len(self.blocks),
                    element.headlines > 0,
                ]
            rows.append(features)
        return rows

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SKELETON_TAGS:
            self._root.label = _resolve_label(dict(attrs), self._root)
            return
        # Tags nested in a hidden inline element must not split the surrounding text block.
        in_hidden_inline = self._open[-1].unseen and not self._holders[-1].unseen
        is_block = not (in_hidden_inline or tag in INLINE_TAGS or tag in INVISIBLE_TAGS)
        if is_block:
            self._end_block()
            while self._holders[-1].tag == "p" or self._holders[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._holders[-1].tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        element = self._child(tag, dict(attrs))
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if is_block:
            self._holders.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._leaves.append((data, element, self._open_tags["a"] > 0))
        elif element.tag == "title" and not self._title:
            self._title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment, as browsers do; the standard library may raise instead."""
        return self.parse_bogus_comment(i, report)

    def _child(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._open[-1]
        naming = " ".join(filter(None, map(attributes.get, NAMING_ATTRIBUTES)))
        names = _extract_names(tag, naming, self._known)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        return Element(
            tag,
            parent,
            names,
            parent.path if names <= parent.path else parent.path | names,
            parent.depth + 1,
            bool(parent.unseen or tag in INVISIBLE_TAGS or hidden),
            _resolve_label(attributes, parent),
        )

    def _close(self, tag: str) -> None:
        while True:
            if self._open[-1] is self._holders[-1]:
                self._end_block()
                self._holders.pop()
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag == tag:
                self._valley = min(self._valley, closed.depth - 1)
                return

    def _end_block(self) -> None:
        leaves, self._leaves = self._leaves, []
        if not leaves or not (
            text := " ".join("".join(leaf[0] for leaf in leaves).split())
        ):
            return
        container = self._holders[-1]
        link_chars = min(
            sum(len(data) for data, _, in_link in leaves if in_link), len(text)
        )
        leaf = max(leaves, key=lambda leaf: len(leaf[0].strip()))[1]
        self.blocks.append(
            Block(text, container, leaf, link_chars, min(self._valley, container.depth))
        )
        self._valley = container.depth
        container.blocks += 1
        container.chars += len(text)
        container.link_chars += link_chars
        container.headlines += container.tag == "h1"
        (container.parent or container).paragraph_chars += len(text) - link_chars


def _resolve_label(attributes: dict[str, str | None], parent: Element) -> bool:
    return (
        attributes[LABEL_ATTRIBUTE] == "1"
        if LABEL_ATTRIBUTE in attributes
        else parent.label
    )


@lru_cache(maxsize=4096)
def _extract_names(
    tag: str, naming: str, known: frozenset[str] | None
) -> frozenset[str]:
    if known is not None and tag not in known:
        # Treat a rare or custom tag, such as <site-footer>, as a div or span with that class name.
        tag, naming = "span" if tag in INLINE_TAGS else "div", f"{tag} {naming}"
    names = frozenset(
        [tag, *(f".{word.lower()}" for word in _NAME_WORD_PATTERN.findall(naming))]
    )
    return names if known is None else names & known
