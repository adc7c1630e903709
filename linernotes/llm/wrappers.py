"""Wrapper induction: learn a site's page template and use it to extract the main content.

Pages are aligned by simple tree matching (Yang, 1991) and merged into one tree, the wrapper, whose
leaves count the texts seen at each position. Text is treated as template if it appears at a leaf on
nearly all pages or belongs to a set that rotates there. All other text is variable, and the main
content is the slot that contains most of it.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from linernotes.llm.dom import PROSE_TAGS, TEXT, Node

TEMPLATE_THRESHOLD = 0.8
MIN_PAGES = 2
# Articles occasionally share a headline or paragraph, so prose needs a higher minimum page count.
MIN_PAGES_FOR_PROSE = 6
MIN_PAGES_FOR_ROTATION = 12

# Cap the wrapper's size, because matching cost is the product of the two tree sizes. Unmatched
# page nodes are treated as variable, so none of their text is lost.
_MAX_NODES = 1000
_MAX_CHILDREN = 50
_TEMPLATE_WEIGHT = 0.02
_DECLARED_WEIGHT = 20
_HEADLINE_WEIGHT = 3
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_DENSITY = 0.7


class Slot(NamedTuple):
    """Adjacent page nodes that repeat the same pattern, such as consecutive paragraphs."""

    label: str
    nodes: list[Node]
    children: list["Slot"]
    prose: bool


@dataclass(eq=False)
class Pattern:
    """A wrapper node, with page counts for the node itself and for each text seen at it.

    The derived properties are cached, so read them only after all pages are merged.
    """

    label: str
    children: list["Pattern"] = field(default_factory=list)
    pages: int = 0
    texts: Counter[str] = field(default_factory=Counter)

    @cached_property
    def rotates(self) -> bool:
        """Whether each page shows one text from a small recurring set here, as in an ad slot."""
        repeated_count = sum(count for count in self.texts.values() if count > 1)
        one_text_per_page = self.texts.total() == self.pages >= MIN_PAGES_FOR_ROTATION
        return one_text_per_page and repeated_count >= TEMPLATE_THRESHOLD * self.pages

    @cached_property
    def varying_chars(self) -> int:
        """The total length of the distinct non-template texts at this node."""
        return sum(len(text) for text in self.texts if not self.is_template(text))

    def is_template(self, text: str, is_prose: bool = False) -> bool:
        """Return whether the text is constant at this node or is rotating non-prose text."""
        min_pages = MIN_PAGES_FOR_PROSE if is_prose else MIN_PAGES
        is_constant = self.texts[text] >= max(
            min_pages, TEMPLATE_THRESHOLD * self.pages
        )
        return is_constant or (self.rotates and not is_prose)


def _is_repeatable(node: Node) -> bool:
    """Return whether the node can share a slot. Classless containers are identified by position."""
    is_bare_container = node.label in ("div", "table", "td", "tr")
    return not is_bare_container or all(child.tag == TEXT for child in node.children)


def build_slot_tree(nodes: list[Node], is_prose: bool = False) -> Slot:
    """Build a slot from the nodes, recursively grouping runs of same-label children into slots."""
    is_prose = is_prose or nodes[0].tag in PROSE_TAGS
    runs: list[list[Node]] = []
    for child in (
        child for node in nodes if not node.furniture for child in node.children
    ):
        if (
            runs
            and runs[-1][0].label == child.label
            and _is_repeatable(child)
            and _is_repeatable(runs[-1][0])
        ):
            runs[-1].append(child)
        else:
            runs.append([child])
    return Slot(
        nodes[0].label,
        nodes,
        [build_slot_tree(run, is_prose) for run in runs],
        is_prose,
    )


def match_trees(pattern: Pattern, slot: Slot) -> list[tuple[Pattern, Slot]]:
    """Return a maximum matching of the trees that preserves labels, parents and sibling order."""
    if pattern.label != slot.label:
        return []
    # Each DP cell holds the best matching of two prefixes: its size and a linked list of its pairs.
    prev_row = [(0, None)] * (len(slot.children) + 1)
    for pattern_child in pattern.children:
        row = [prev_row[0]]
        for col, slot_child in enumerate(slot.children):
            best = (
                row[col] if row[col][0] >= prev_row[col + 1][0] else prev_row[col + 1]
            )
            if pattern_child.label == slot_child.label:
                size, backpointer = prev_row[col]
                if (
                    size + len(pairs := match_trees(pattern_child, slot_child))
                    > best[0]
                ):
                    best = (size + len(pairs), (pairs, backpointer))
            row.append(best)
        prev_row = row
    matching = [(pattern, slot)]
    backpointer = prev_row[-1][1]
    while backpointer:
        pairs, backpointer = backpointer
        matching += pairs
    return matching


def _walk(slot: Slot) -> Iterator[Slot]:
    stack = [slot]
    while stack:
        yield (slot := stack.pop())
        stack += slot.children


def _is_menu(node: Node) -> bool:
    if node.tag == TEXT or node.tag in PROSE_TAGS:
        return False
    leaves = list(node.leaves())
    link_chars = sum(leaf.link_chars for leaf in leaves)
    return sum(leaf.links for leaf in leaves) >= _MIN_MENU_LINKS and (
        link_chars >= _MIN_MENU_LINK_DENSITY * sum(len(leaf.text) for leaf in leaves)
    )


class Wrapper:
    """The merged tree of a sample of one site's pages. A single page yields no template."""

    def __init__(self, pages: Iterable[Slot]) -> None:
        self._root = Pattern("html")
        self._size = 1
        self._seen: set[str] = set()
        for page in pages:
            if not self._is_copy(page):
                self._merge(self._root, page, self._partners(page))

    def _partners(self, page: Slot) -> dict[int, Pattern]:
        return {id(slot): pattern for pattern, slot in match_trees(self._root, page)}

    def _is_copy(self, page: Slot) -> bool:
        """Return whether the page duplicates an article, which would be mistaken for template."""
        articles = [slot for slot in _walk(page) if slot.nodes[0].tag == "article"]
        nodes = [node for slot in articles or [page] for node in slot.nodes]
        texts = [leaf.text for node in nodes for leaf in node.leaves()]
        seen_chars = sum(len(text) for text in texts if text in self._seen)
        self._seen.update(texts)
        return seen_chars > (0.6 if articles else 0.9) * sum(map(len, texts))

    def _merge(self, pattern: Pattern, slot: Slot, matches: dict[int, Pattern]) -> None:
        pattern.pages += 1
        if slot.label == TEXT:
            pattern.texts.update({node.text for node in slot.nodes})
        position = 0
        for child in slot.children:
            if pattern_child := matches.get(id(child)):
                position = pattern.children.index(pattern_child)
            elif self._size < _MAX_NODES and len(pattern.children) < _MAX_CHILDREN:
                pattern.children.insert(position, pattern_child := Pattern(child.label))
                self._size += 1
            else:
                continue
            self._merge(pattern_child, child, matches)
            position += 1

    def extract(self, page: Slot) -> str:
        """Extract the page's main content as space-separated blocks, excluding template text."""
        matches, weights = self._partners(page), {}
        template: set[Node] = set()
        for slot in reversed(list(_walk(page))):
            weight = sum(weights[id(child)] for child in slot.children)
            if slot.label == TEXT:
                pattern = matches.get(id(slot)) or Pattern(TEXT)
                template.update(
                    n for n in slot.nodes if pattern.is_template(n.text, slot.prose)
                )
                weight = _content_weight(slot, pattern)
            weights[id(slot)] = weight
        nodes = [
            node for slot in _find_content_slots(page, weights) for node in slot.nodes
        ]
        blocks = (
            block
            for node in nodes
            if not node.furniture
            for block in node.children or [node]
        )
        leaves = [
            leaf for block in blocks if not _is_menu(block) for leaf in block.leaves()
        ]
        return " ".join(leaf.text for leaf in leaves if leaf not in template)


def _content_weight(slot: Slot, pattern: Pattern) -> float:
    """Score a leaf by its variable non-link characters, averaged over the site and this page."""
    chars = sum(len(node.text) for node in slot.nodes)
    varying_chars = sum(
        len(node.text) for node in slot.nodes if not pattern.is_template(node.text)
    )
    non_link_ratio = max(
        1 - sum(node.link_chars for node in slot.nodes) / chars, _TEMPLATE_WEIGHT
    )
    page_weight = _TEMPLATE_WEIGHT * chars + varying_chars
    return non_link_ratio * (page_weight + pattern.varying_chars) / (pattern.pages + 1)


def _find_content_slots(slot: Slot, weights: dict[int, float]) -> list[Slot]:
    """Descend to the container with most of the variable text, keeping a preceding headline."""

    def score_slot(child: Slot) -> float:
        if any(node.declared and not node.furniture for node in child.nodes):
            return (weights[id(child)] + 1) * _DECLARED_WEIGHT
        return weights[id(child)] * (_HEADLINE_WEIGHT if child.nodes[0].headline else 1)

    def is_variable(child: Slot) -> bool:
        chars = sum(len(leaf.text) for node in child.nodes for leaf in node.leaves())
        return weights[id(child)] > _TEMPLATE_WEIGHT * chars

    headline: list[Slot] = []
    while slot.children and slot.nodes[0].tag != "article":
        scores = [score_slot(child) for child in slot.children]
        best_idx = scores.index(max(scores))
        best_node = slot.children[best_idx].nodes[0]
        has_prose = any(
            c.nodes[0].tag in PROSE_TAGS and is_variable(c) for c in slot.children
        )
        has_majority = 2 * scores[best_idx] > sum(scores)
        if (
            not has_majority
            or best_node.tag == TEXT
            or (has_prose and not best_node.declared)
        ):
            break
        preceding = (s for child in slot.children[:best_idx] for s in _walk(child))
        headline = [s for s in preceding if s.nodes[0].tag == "h1" and is_variable(s)][
            -1:
        ] or headline
        slot = slot.children[best_idx]
    return [slot] if slot.nodes[0].headline else [*headline, slot]
