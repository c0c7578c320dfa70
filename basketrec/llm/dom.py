"""Parse HTML into a tree of block elements and text blocks, and align two such trees.

Sibling elements with the same structure, such as an article's paragraphs, collapse into one node.
The tree therefore reflects a page's layout rather than its length, and pages from the same site
have few distinct trees.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# Block-level elements, and the subset of them that make up prose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """article aside center details dialog div fieldset footer form header hgroup legend main menu
    nav section table tbody td tfoot th thead tr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, landmark roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav noscript object select svg
    template video""".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright footer
    gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo recommended related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_CONTAINER_TAGS = ("div", "form", "section")
# Nesting beyond this depth is flattened.
_MAX_DEPTH = 128

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?:
        (script|style|title|textarea|iframe|noembed|noframes)(?![^\s/>]).*?(?:</\1[^>]*+>|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})(?:>|\Z)
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHARREF_RE = re.compile(r"&#0*+(\d{8})\d*+|&#0++(?=\d)")


class Node(NamedTuple):
    """A layout tree node, labeled with the element's tag and first class."""

    label: str
    children: tuple[Node, ...]


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``node`` is the preorder index of its node in the page layout."""

    tag: str
    label: str
    parent: Element | None
    is_chrome: bool
    in_article: bool
    children: list[Element] = field(default_factory=list)
    layout: Node | None = None
    node: int = 0
    size: int = 0


class Block(NamedTuple):
    """A text block, its containing element, and the number of its characters inside links."""

    text: str
    element: Element
    linked: int


class Page:
    """A parsed page: its non-boilerplate text ``blocks`` in document order, and its ``layout``."""

    def __init__(self, html: str) -> None:
        self.root = Element("", "", None, False, False)
        self.elements, self.blocks = [self.root], []
        self._open = [self.root]
        self._pieces = []
        self._linked = 0
        self._parse(html)
        self._drop_chrome()
        self.layout = self._fold()

    def _parse(self, html: str) -> None:
        parts = _MARKUP_RE.split(html.removeprefix("\ufeff"))
        self._pieces.append(parts[0])
        in_link, skip_stack = False, []
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag:
                name, is_end, label, is_boilerplate = _parse_tag(tag, attributes)
                if name in BLOCK_TAGS:
                    self._end_block()
                    if is_end:
                        self._close(name)
                    else:
                        self._start(name, label, is_boilerplate or bool(skip_stack))
                    while skip_stack and skip_stack[-1][1] not in self._open:
                        skip_stack.pop()
                    in_link = in_link and not is_end
                elif name in VOID_TAGS:
                    self._pieces.append(" " * (name in ("br", "hr")))
                elif skip_stack and name == skip_stack[-1][0]:
                    skip_stack.pop() if is_end else skip_stack.append(skip_stack[-1])
                elif is_boilerplate and not is_end and not attributes.endswith("/"):
                    skip_stack.append((name, self._open[-1]))
                elif name == "a":
                    in_link = not is_end
            if text and not skip_stack:
                self._pieces.append(text)
                self._linked += len(text.strip()) if in_link else 0
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            if "&" in text:
                text = "".join(
                    unescape(_OVERSIZED_CHARREF_RE.sub(r"&#\1", p))
                    for p in self._pieces
                )
            if text := " ".join(text.split()):
                self.blocks.append(
                    Block(text, self._open[-1], min(self._linked, len(text)))
                )
                self._open[-1].size += len(text)
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, label: str, is_boilerplate: bool) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(
            tag, HEADING_TAGS if tag in PROSE_TAGS else ()
        )
        while self._open[-1].tag == "p" or self._open[-1].tag in tags_to_close:
            self._open.pop()
        if len(self._open) == _MAX_DEPTH:
            self._open.pop()
        parent = self._open[-1]
        in_article = parent.in_article or tag in ("article", "main")
        is_boilerplate = is_boilerplate or (tag == "header" and not in_article)
        self.elements.append(Element(tag, label, parent, is_boilerplate, in_article))
        self._open.append(self.elements[-1])

    def _close(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag == tag:
                del self._open[depth:]
                return

    def _drop_chrome(self) -> None:
        """Remove boilerplate elements and their text blocks.

        An element's own boilerplate flag is ignored if it is an article with a title, or a
        container that holds the title and most of the page's text.
        """
        title_ancestors = set()
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
            if element.tag in ("h1", "main") or element in title_ancestors:
                title_ancestors.add(element.parent)
        for element in self.elements[1:]:
            is_main_container = (
                2 * element.size > self.root.size and element.tag in _CONTAINER_TAGS
            )
            if element in title_ancestors and (
                is_main_container or element.tag in ("article", "main")
            ):
                element.is_chrome = False
            element.is_chrome |= element.parent.is_chrome
        self.elements = [element for element in self.elements if not element.is_chrome]
        self.blocks = [block for block in self.blocks if not block.element.is_chrome]

    def _fold(self) -> Node:
        for element in self.elements[1:]:
            element.parent.children.append(element)
        for element in reversed(self.elements):
            distinct_layouts = dict.fromkeys(child.layout for child in element.children)
            element.layout = Node(element.label, tuple(distinct_layouts))
        for element in self.elements:
            positions = (
                dict(_children_with_positions(element.layout, element.node))
                if element.children
                else {}
            )
            for child in element.children:
                child.node = positions[child.layout]
        return self.root.layout


@lru_cache(maxsize=1024)
def align_layout(layout: Node, prototype: Node) -> list[int]:
    """Assign a *slot* id to each node of ``layout`` by simple tree matching against ``prototype``.

    Nodes from different pages that match the same prototype node get the same slot. The slot of
    an unmatched node is derived from its parent's slot and its own label.
    """
    slots = []

    def assign_slots(node: Node, prototype_node: Node | None, slot: int) -> None:
        slots.append(slot)
        matches = (
            dict(_match_children(node, prototype_node)[1]) if prototype_node else {}
        )
        for index, child in enumerate(node.children):
            match_index = matches.get(index)
            child_slot = stable_hash(f"{slot} {match_index} {child.label}")
            assign_slots(
                child,
                None if match_index is None else prototype_node.children[match_index],
                child_slot,
            )

    assign_slots(layout, prototype, 0)
    return slots


def count_matched_nodes(left: Node, right: Node) -> int:
    """Return the size of the maximum top-down, order-preserving tree matching (Yang, 1991)."""
    return _match_children(left, right)[0] if left.label == right.label else 0


def layout_similarity(left: Node, right: Node) -> float:
    """Return the fraction of the smaller layout's nodes that match, excluding the root."""
    return (count_matched_nodes(left, right) - 1) / max(
        min(_count_nodes(left), _count_nodes(right)) - 1, 1
    )


def hash_layout_features(layout: Node) -> list[int]:
    """Hash each node's label path, with and without its subtree, for finding similar layouts."""
    features = set()

    def visit(node: Node, parent_path_hash: int) -> int:
        path_hash = stable_hash(f"{parent_path_hash} {node.label}")
        subtree_hash = stable_hash(
            f"{path_hash} {[visit(child, path_hash) for child in node.children]}"
        )
        features.update((path_hash, subtree_hash))
        return subtree_hash

    visit(layout, 0)
    return sorted(features)


def stable_hash(text: str) -> int:
    """Return a signed 64-bit hash that is deterministic across processes."""
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


@lru_cache(maxsize=8192)
def _match_children(left: Node, right: Node) -> tuple[int, list[tuple[int, int]]]:
    """Return the size and child index pairs of the best matching rooted at two matched nodes."""
    scores = [[0] * (len(right.children) + 1)]
    for left_child in left.children:
        prev_row, row = scores[-1], [0]
        for index, right_child in enumerate(right.children):
            row.append(
                max(
                    row[-1],
                    prev_row[index + 1],
                    prev_row[index] + count_matched_nodes(left_child, right_child),
                )
            )
        scores.append(row)
    pairs = []
    i = len(left.children)
    j = len(right.children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return 1 + scores[-1][-1], pairs


def _children_with_positions(node: Node, position: int) -> list[tuple[Node, int]]:
    """Return a node's children paired with their preorder positions."""
    children = []
    for child in node.children:
        children.append((child, position + 1))
        position += _count_nodes(child)
    return children


def _count_nodes(node: Node) -> int:
    return 1 + sum(map(_count_nodes, node.children))


def _parse_tag(tag: str, attributes: str) -> tuple[str, bool, str, bool]:
    """Parse a tag into ``(name, is_end, label, is_boilerplate)``."""
    name = tag.lower().removeprefix("/")
    is_boilerplate = name in BOILERPLATE_TAGS
    if not attributes or name in ("html", "head", "body"):
        return name, tag[0] == "/", name, is_boilerplate
    hyphenated = re.sub("(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
    values = {key: "".join(value) for key, *value in _ATTRIBUTE_RE.findall(hyphenated)}
    identifiers = (
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate |= is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", identifiers)
    )
    first_identifier = re.match(r"\s*([a-z_-]*)", identifiers)[1]
    return (
        name,
        tag[0] == "/",
        f"{name}.{first_identifier}".removesuffix("."),
        is_boilerplate,
    )
