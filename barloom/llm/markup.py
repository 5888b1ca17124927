"""Lenient HTML parser that converts a page into a tree of nodes containing text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Elements whose content is neither page text nor markup.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript template iframe noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Layout elements. Each becomes a node in the style tree.
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header main menu nav ol section
    table ul""".split()
)
# Elements that only delimit text blocks. They belong to the enclosing node unless they have a class, id or role.
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary td th tr".split()
)
CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# Maps a start tag to the open elements it implicitly closes, where HTML allows omitting the end tag.
IMPLIED_END_TAGS = {
    tag: group
    for group in (("li",), ("dd", "dt"), ("td", "th"), ("tr",))
    for tag in group
}

TOKEN_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                     # a comment,
           | [!?][^>]*+>?                                         # a declaration, or
           | (/?)([a-zA-Z][^\s/>]*+)                              # a tag
             ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>] )*+)>?     # and its attributes
        )""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}


@dataclass(slots=True, eq=False)
class PageNode:
    """An HTML element represented as a node in its site's style tree.

    Attributes:
        path: Hash of the tags, names and sibling indices from the root down. Used to merge nodes across pages.
        names: The element's classes, id and role, each split into a tuple of words.
        style: Tags of the node's text blocks and child nodes, in document order.
        n_chars, n_link_chars: Total length and link text length of the node's own text blocks.
    """

    parent: PageNode | None
    path: int
    tag: str
    names: tuple[tuple[str, ...], ...] = ()
    style: list[str] = field(default_factory=list)
    n_children: dict[str, int] = field(default_factory=dict)
    n_chars: int = 0
    n_link_chars: int = 0

    def child(self, tag: str, names: tuple[tuple[str, ...], ...]) -> PageNode:
        """Add a child node. Identical siblings are numbered if they are containers; otherwise they share a path."""
        signature = f"{tag}{names}"
        index = self.n_children[signature] = (
            self.n_children.get(signature, 0) + 1 if tag in CONTAINER_TAGS else 0
        )
        return PageNode(
            self, fingerprint(f"{self.path}/{signature}{index}"), tag, names
        )


def fingerprint(text: str) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(text.encode()) >> 1


class ParsedPage:
    """A page's nodes (parents first) and text blocks (in document order, each paired with its node).

    Within a block, character references are decoded and whitespace, including line breaks, is collapsed to one space.
    """

    def __init__(self, html: str) -> None:
        self.branches = [PageNode(None, 0, "body")]
        self.blocks: list[tuple[PageNode, str]] = []
        self._open: list[tuple[str, PageNode]] = [("", self.branches[0])]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_link, self._n_link_chars = False, 0
        self._unseen: tuple[str, int] | None = None

        pos = 0
        while token := TOKEN_PATTERN.search(html, pos):
            self._add_text(html[pos : token.start()])
            pos, (is_end_tag, tag, attributes) = token.end(), token.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                pos = RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._add_text(html[pos:])
        self._end_block()

    def text_of(self, node_indices: Iterable[int]) -> str:
        """Return the text blocks of the nodes at the given indices, one per line."""
        selected_nodes = {self.branches[index] for index in node_indices}
        return "\n".join(text for node, text in self.blocks if node in selected_nodes)

    def _add_text(self, text: str) -> None:
        if text and not self._unseen:
            self._text.append(text := unescape(text))
            self._n_link_chars += len(text) if self._in_link else 0

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            node = self._open[-1][1]
            node.n_chars += len(text)
            node.n_link_chars += min(self._n_link_chars, len(text))
            self.blocks.append((node, text))
        self._text, self._n_link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        names, is_hidden = _parse_attributes(attributes)
        if tag in CONTAINER_TAGS or tag in TEXT_BLOCK_TAGS:
            self._end_block()
            self._unseen = None
            self._end_implied(("p", *IMPLIED_END_TAGS.get(tag, ())))
            node = self._open[-1][1]
            node.style.append(tag)
            if tag in CONTAINER_TAGS or names or is_hidden:
                self.branches.append(
                    node := node.child(
                        tag, (*names, ("hidden",)) if is_hidden else names
                    )
                )
            self._open.append((tag, node))
            self._n_open[tag] += 1
        elif tag == "br":
            self._add_text(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in VOID_TAGS or attributes.endswith("/") and tag != "a":
            pass
        elif self._unseen:
            self._unseen = (self._unseen[0], self._unseen[1] + (tag == self._unseen[0]))
        elif tag in CONTROL_TAGS or is_hidden and tag not in ("html", "body"):
            self._unseen = (tag, 1)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def _end_implied(self, tags: tuple[str, ...]) -> None:
        """Close the outermost element in ``tags`` that is open within the innermost container."""
        tag_to_close = None
        for tag, _ in reversed(self._open[-len(TEXT_BLOCK_TAGS) :]):
            if tag not in TEXT_BLOCK_TAGS:
                break
            tag_to_close = tag if tag in tags else tag_to_close
        if tag_to_close:
            self._end(tag_to_close)

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            self._end_block()
            self._in_link, self._unseen, closed_tag = False, None, None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._n_open[closed_tag] -= 1
        elif self._unseen and tag == self._unseen[0]:
            self._unseen = (tag, self._unseen[1] - 1) if self._unseen[1] > 1 else None
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._end_block()


@lru_cache(maxsize=4096)
def _parse_attributes(attributes: str) -> tuple[tuple[tuple[str, ...], ...], bool]:
    """Return the words of each class, id and role in a start tag, and whether the element is hidden.

    Digits are dropped so that ``post-17`` and ``post-18`` map to the same position in a site's style tree.
    """
    values = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    names = (
        tuple(word.lower() for word in NAME_WORD_PATTERN.findall(label))
        for label in labels
    )
    return tuple(filter(None, names)), "hidden" in values or bool(
        HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
