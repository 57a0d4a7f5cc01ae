"""Extracts text, ancestor and position features for each leaf block of an HTML page.

No feature is a hard-coded rule for main content; all weights are learnt. Class name tokens are crossed with the role of
their element, which distinguishes ``sidebar`` on a small box from ``sidebar-right`` on a page-wide wrapper. For unseen
names, position features provide the signal: they locate a block relative to the container with the most prose (non-link
text) and to the container that follows the title.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from sparkwrangle.llm.html_blocks import HEADINGS, Block, Element

N_FEATURES = 2**18

# Tags that structure text. All other tags are treated as layout containers.
_CONTENT_TAGS = HEADINGS | {
    "blockquote",
    "caption",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
}
_CONTENT_TAGS |= {"table", "th", "tr", "ul"}
_PARAGRAPH_CHARS = 80
_SENTENCE_ENDS = '.!?…。"”»'
# A block inherits name features from at most this many of its nearest named ancestors.
_MAX_NAMED_ANCESTORS = 10


def _hashed(features: Iterable[str]) -> list[int]:
    return [zlib.crc32(feature.encode()) % N_FEATURES for feature in features]


class _PositionFeatureCache(dict):
    """Memoises the features for a block's position relative to an anchor. There are few distinct keys."""

    def __missing__(self, key: tuple) -> list[int]:
        relation, anchors_agree, tag, is_named, is_repeated, title_offset, landmark = (
            key
        )
        contexts = [
            anchors_agree,
            (anchors_agree, tag, is_named),
            (is_repeated, tag == "section"),
            f"title {title_offset}",
            landmark,
        ]
        return self.setdefault(
            key, _hashed(f"{relation} {context}" for context in contexts)
        )


_POSITION_FEATURES = _PositionFeatureCache()


@dataclass(eq=False, slots=True, repr=False)
class _Node:
    """An element whose subtree contains text. Fields aggregated from its blocks come first, then inherited ones."""

    element: Element
    parent: _Node | None
    first: int
    last: int = 0
    chars: int = 0
    prose: float = 0.0
    holds_landmark: bool = False
    container: _Node | None = None
    article: _Node | None = None
    in_main: bool = False
    # ID shared by elements with the same path of tags and names, such as the comments in a thread.
    path: int = 0
    n_named: int = 0
    n_repeated: int = 0
    tags: frozenset[int] = frozenset()
    names: tuple[list[int], ...] = ()

    def holds(self, index: int) -> bool:
        return self.first <= index <= self.last


def _build_tree(blocks: Sequence[Block]) -> dict[Element, _Node]:
    """Build the nodes and aggregate their subtree statistics. Parents precede their children in the result."""
    nodes: dict[Element, _Node] = {}
    for index, (text, link_density, leaf) in enumerate(blocks):
        unvisited, element = [], leaf
        while element and element not in nodes:
            unvisited.append(element)
            element = element.parent
        for element in reversed(unvisited):
            nodes[element] = _Node(element, nodes.get(element.parent), index)
        node = nodes[leaf]
        node.last, node.chars, node.prose = (
            index,
            node.chars + len(text),
            node.prose + len(text) * (1 - link_density),
        )
    for node in reversed(nodes.values()):
        node.holds_landmark |= node.element.tag in ("article", "main")
        if parent := node.parent:
            parent.last, parent.chars = (
                max(parent.last, node.last),
                parent.chars + node.chars,
            )
            parent.prose += node.prose
            parent.holds_landmark |= node.holds_landmark
    return nodes


class _Anchor:
    """A candidate main-content container. ``places`` holds the indices of the blocks directly inside it."""

    def __init__(self, node: _Node, places: Sequence[int]):
        self.node = node
        self._first = places[0]
        self._last = places[-1]
        self._widening = [node]
        while (node := node.parent) and len(self._widening) < 3:
            if (node.first, node.last) != (
                self._widening[-1].first,
                self._widening[-1].last,
            ):
                self._widening.append(node)

    def relation(self, index: int, container: _Node) -> str:
        if container.path == self.node.path:
            return (
                "own"
                if container is self.node
                else f"twin {bool(container.element.names)}"
            )
        side = (
            "before"
            if index < self._first
            else "after" if index > self._last else "amid"
        )
        return f"{side} {sum(not scope.holds(index) for scope in self._widening)}"


class _Page:
    def __init__(self, blocks: Sequence[Block]):
        self._blocks = blocks
        self._nodes = _build_tree(blocks)
        self._prose = next(iter(self._nodes.values())).prose + 1
        self._place_nodes()
        self._leaves = [self._nodes[block.element] for block in blocks]
        self._title = self._find_title()
        articles = [node for node in self._nodes.values() if node.article is node]
        self._article = max(
            articles,
            key=lambda node: (node.holds(self._title), node.prose),
            default=None,
        )
        self._name_nodes()

        self._has_main = any(element.tag == "main" for element in self._nodes)
        self._own_prose: Counter[_Node] = Counter()
        for (text, link_density, _), leaf in zip(blocks, self._leaves):
            self._own_prose[leaf.container] += len(text) * (1 - link_density)
        self._heaviest = self._anchor(max(self._own_prose, key=self._own_prose.get))
        self._leading = self._anchor(self._find_lead() or self._heaviest.node)

    def _place_nodes(self) -> None:
        path_ids: dict[tuple, int] = {}
        for node in self._nodes.values():
            parent = node.parent or node
            tag = node.element.tag
            names = node.element.names
            is_paragraph = (
                tag in ("div", "td") and not names and node.first == node.last
            )
            node.container = (
                parent.container if tag in _CONTENT_TAGS or is_paragraph else node
            )
            node.article = parent.article or (node if tag == "article" else None)
            node.in_main = parent.in_main or tag == "main"
            node.path = path_ids.setdefault(
                (parent.path, tag, names[:1]), len(path_ids) + 1
            )

    def _find_title(self) -> int:
        """Return the block index of the most likely title, or -1. Prefer ``h1`` to ``h2``, then headings in articles."""
        candidates = [
            (
                link_density < 1,
                element.tag == "h1",
                leaf.article is not None,
                index if element.tag == "h1" else -index,
            )
            for index, ((_, link_density, element), leaf) in enumerate(
                zip(self._blocks, self._leaves)
            )
            if element.tag == "h1" or (element.tag == "h2" and link_density < 1)
        ]
        return abs(max(candidates)[-1]) if candidates else -1

    def _name_nodes(self) -> None:
        sibling_counts = Counter(
            (node.parent, node.path)
            for node in self._nodes.values()
            if node.last > node.first
        )
        for node in self._nodes.values():
            parent, tag, names = (
                node.parent or node,
                node.element.tag,
                node.element.names,
            )
            node.n_named = parent.n_named + bool(names and tag not in HEADINGS)
            node.n_repeated = parent.n_repeated + (
                sibling_counts[node.parent, node.path] > 1
            )
            role = self._role(node)
            node.tags = parent.tags.union(_hashed([f"in {tag}", f"in {tag} as {role}"]))
            node.names = parent.names
            if names:
                tokens = [
                    *(token for name in names for token in name),
                    *(f"just {'-'.join(name)}" for name in names),
                ]
                roles = (
                    [role] if role in ("heading", "frame", "sleeve") else [role, "part"]
                )
                name_features = _hashed(
                    f"name {token} on {role_name}"
                    for token in tokens
                    for role_name in roles
                )
                node.names = (name_features, *parent.names[: _MAX_NAMED_ANCESTORS - 1])

    def _role(self, node: _Node) -> str:
        """Classify an element's role in the page layout. Its name and tag features are crossed with this role."""
        if node.element.tag in HEADINGS:
            return "heading"
        has_most_prose = node.prose > 0.6 * self._prose
        if (
            node.holds(self._title) and (has_most_prose or node.holds_landmark)
        ) or node.prose > 0.97 * self._prose:
            return "frame"
        if node.holds(self._title):
            return "titled"
        if (
            self._title < 0
            and self._article
            and node.holds(self._article.first)
            and node.holds(self._article.last)
        ):
            return "sleeve"
        return ("bulk " if has_most_prose else "box ") + str(node.holds_landmark)

    def _find_lead(self) -> _Node | None:
        """Return the container of the first paragraph after the title, or in the article if there is no title."""
        start = (
            self._title
            if self._title >= 0 or not self._article
            else self._article.first
        )
        if start < 0:
            return None
        for (text, link_density, element), leaf in zip(
            self._blocks[start:], self._leaves[start:]
        ):
            is_long = len(text) * (1 - link_density) >= _PARAGRAPH_CHARS
            if is_long and element.tag not in HEADINGS and leaf.container is not leaf:
                return leaf.container
        return None

    def _anchor(self, container: _Node) -> _Anchor:
        return _Anchor(
            container,
            [
                index
                for index, leaf in enumerate(self._leaves)
                if leaf.container is container
            ],
        )

    def _landmark(self, leaf: _Node) -> str:
        if leaf.article:
            return "article" if leaf.article is self._article else "other article"
        return f"beside {self._article is not None} {leaf.in_main} {self._has_main}"

    def describe(self, index: int) -> set[int]:
        (text, link_density, element), leaf = self._blocks[index], self._leaves[index]
        container = leaf.container
        parent = leaf.parent or leaf
        kind = "heading" if element.tag in HEADINGS else element.tag
        length_bin = min(len(text).bit_length(), 10)
        link_bin = int(2.99 * link_density)
        parent_link_bin = int(3.99 * (1 - parent.prose / parent.chars))
        title_offset = (
            "none" if self._title < 0 else min(max(index - self._title, -1), 2)
        )
        landmark = self._landmark(leaf)
        anchors_agree = self._heaviest.node.path == self._leading.node.path
        block_features = [
            f"tag {element.tag}",
            f"tag {kind} in {parent.element.tag}",
            f"length {length_bin} {kind == 'heading'}",
            f"ends {text[-1] in _SENTENCE_ENDS} {'©' in text}",
            f"links {link_bin}",
            f"links {link_bin} amid {parent_link_bin} of {min(parent.last - parent.first, 2)}",
            f"container links {int(3.99 * (1 - container.prose / container.chars))}",
            f"container share {int(5 * self._own_prose[container] / self._prose)}",
            f"title {title_offset}",
            f"title {title_offset} {container.holds(self._title)}",
            f"landmark {landmark}",
        ]
        features = _hashed(block_features)
        for name, anchor in (("heaviest", self._heaviest), ("leading", self._leading)):
            relation = f"{name} {anchor.relation(index, container)}"
            is_named = leaf.n_named > anchor.node.n_named
            is_repeated = leaf.n_repeated > anchor.node.n_repeated
            features += _POSITION_FEATURES[
                relation,
                anchors_agree,
                container.element.tag,
                is_named,
                is_repeated,
                title_offset,
                landmark,
            ]
        return set(features).union(leaf.tags, *leaf.names)


def extract_block_features(blocks: Sequence[Block]) -> list[set[int]]:
    """Return the set of hashed feature indices for each block of a page."""
    return list(map(_Page(blocks).describe, range(len(blocks)))) if blocks else []
