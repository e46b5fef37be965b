"""Build page layout trees and align them with the Simple Tree Matching algorithm.

See Yang, "Identifying Syntactic Differences Between Two Programs", 1991. The implementation is
iterative, so tree depth is not bounded by the recursion limit.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Generator
from dataclasses import dataclass, field

from duebook.llm.dom import FLOW_TAGS, TextBlock, Element

# Minimum number of siblings with the same structure to treat as a list of records.
_MIN_RECORDS = 3


@dataclass(eq=False)
class LayoutNode:
    """A layout tree node. In a single page's tree, ``elements`` holds its DOM elements."""

    label: str
    elements: list[Element] = field(default_factory=list)
    children: list[LayoutNode] = field(default_factory=list)


def _assign_shape_ids(elements: list[Element]) -> dict[Element, int]:
    """Assign an id to each element containing text. Elements with the same structure share one."""
    ids_by_signature, shape_ids = {}, {}
    for element in reversed(
        [descendant for element in elements for descendant in element.walk()]
    ):
        child_shapes = frozenset(
            shape_ids[child] for child in element.children if child in shape_ids
        )
        if child_shapes or any(isinstance(item, TextBlock) for item in element.content):
            shape_ids[element] = ids_by_signature.setdefault(
                (element.label, child_shapes), len(ids_by_signature)
            )
    return shape_ids


def build_layout_tree(elements: list[Element]) -> LayoutNode:
    """Build the layout tree of a page's text, collapsing repeated elements into a single node.

    This applies to paragraphs, siblings with the same class, records, and the children of any
    collapsed node.
    """
    shape_ids = _assign_shape_ids(elements)
    root = LayoutNode(elements[0].label, elements)
    stack = [root]
    while stack:
        node = stack.pop()
        children = [
            child
            for element in node.elements
            for child in element.children
            if child in shape_ids
        ]
        shape_counts, groups = Counter(map(shape_ids.get, children)), defaultdict(list)
        for child in children:
            if len(node.elements) > 1 or child.tag in FLOW_TAGS or "." in child.label:
                groups[child.label].append(child)
            else:
                groups[
                    (
                        shape_ids[child]
                        if shape_counts[shape_ids[child]] >= _MIN_RECORDS
                        else child
                    )
                ].append(child)
        node.children = [LayoutNode(group[0].label, group) for group in groups.values()]
        stack += node.children
    return root


# A matching is one of (0,), (pair_count, left_node, right_node, child_matching) or
# (pair_count, first_matching, second_matching). Nesting lets two be combined without copying.
_Matching = tuple
_EMPTY_MATCHING: _Matching = (0,)


def _match_subtrees(
    left: LayoutNode, right: LayoutNode
) -> Generator[tuple[LayoutNode, LayoutNode], _Matching, _Matching]:
    """Compute the maximum matching of two subtrees whose roots have the same label.

    Instead of recursing, this yields each pair of children and expects their matching via ``send``.
    """
    row = [_EMPTY_MATCHING] * (len(right.children) + 1)
    for left_child in left.children:
        prev_row, row = row, [_EMPTY_MATCHING]
        for j, right_child in enumerate(right.children):
            best = row[j] if row[j][0] >= prev_row[j + 1][0] else prev_row[j + 1]
            if left_child.label == right_child.label:
                child_matching = yield left_child, right_child
                if prev_row[j][0] + child_matching[0] > best[0]:
                    best = (
                        prev_row[j][0] + child_matching[0],
                        prev_row[j],
                        child_matching,
                    )
            row.append(best)
    return 1 + row[-1][0], left, right, row[-1]


def match_trees(
    left: LayoutNode, right: LayoutNode
) -> list[tuple[LayoutNode, LayoutNode]]:
    """Return a maximum matching of nodes with equal labels, as pairs in pre-order.

    The matching preserves parent-child relationships and sibling order.
    """
    call_stack = [_match_subtrees(left, right)] if left.label == right.label else []
    result = None
    while call_stack:
        try:
            call_stack.append(_match_subtrees(*call_stack[-1].send(result)))
            result = None
        except StopIteration as stop:
            call_stack.pop()
            result = stop.value
    pairs, stack = [], [result or _EMPTY_MATCHING]
    while stack:
        match stack.pop():
            case _, left_node, right_node, child_matching:
                pairs.append((left_node, right_node))
                stack.append(child_matching)
            case _, first_matching, second_matching:
                stack += [second_matching, first_matching]
    return pairs
