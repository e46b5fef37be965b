"""Wrapper induction: learn the layout shared by a site's pages by aligning their DOM trees.

Aligned elements map to the same *layout node*. Text that is constant in a node is the site's
template, and nodes whose text varies are content. Article extraction starts from the node with the
most varying prose and expands outwards to include related content nodes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from duebook.llm.dom import FLOW_TAGS, HEADING_TAGS, TextBlock, Element
from duebook.llm.markup_hints import BoilerplateHint
from duebook.llm.tree_matching import LayoutNode, match_trees, build_layout_tree

_ARTICLE_NAMES = frozenset("article entry main post story".split())
_NON_MENU_TAGS = FLOW_TAGS | {"article", "body", "main"}

_MIN_CONSTANT_PAGE_RATIO = 0.9
MIN_PAGES_FOR_TEMPLATE_LINE = 6
_TEMPLATE_TEXT_RATIO = 0.5
_MENU_LINK_DENSITY = 0.7
# Minimum characters per page and maximum link density for text to count as prose.
_MIN_PROSE_CHARS = 100
_MAX_PROSE_LINK_DENSITY = 0.15
# Article score multiplier for nodes under a boilerplate hint or a constant heading.
_SUSPECT_WEIGHT = 0.25
_SIBLING_RATIO = 0.5
_NO_HEADING_RANK = len(HEADING_TAGS) + 1

_ContentNode = Element | TextBlock


@dataclass
class LayoutNodeStats:
    """Cross-page statistics for a layout node. Block and character counts include descendants."""

    tag: str
    hint: BoilerplateHint
    pages: int = 0
    texts: Counter[TextBlock] = field(default_factory=Counter)
    blocks: int = 0
    chars: int = 0
    linked: int = 0
    varying: int = 0
    # The part of ``varying`` found directly in the node or in its paragraphs and lists.
    running: int = 0
    # The highest rank of a non-constant heading (1 for h1), and whether it was observed to vary.
    title_rank: int = _NO_HEADING_RANK
    is_title_proven: bool = False
    first_is_heading: bool = False
    first_is_constant: bool = False

    @property
    def weight(self) -> float:
        return self.varying / max(self.pages, 1)

    @property
    def is_menu(self) -> bool:
        return (
            self.tag not in _NON_MENU_TAGS
            and self.linked > _MENU_LINK_DENSITY * self.chars
        )

    @property
    def is_prose(self) -> bool:
        return (
            self.weight >= _MIN_PROSE_CHARS
            and self.linked <= _MAX_PROSE_LINK_DENSITY * self.chars
        )

    @property
    def is_template_box(self) -> bool:
        """Whether this is a site widget with a constant heading, such as "Readers say"."""
        return self.first_is_heading and self.first_is_constant and self.title_rank > 2


def _read(
    parent: Element,
    parts: Sequence[_ContentNode],
    is_skipped: Callable[[Element], bool],
) -> Iterator[tuple[Element, TextBlock]]:
    """Yield ``(element, block)`` pairs for the given parts of ``parent``, in document order."""
    stack = [(parent, part) for part in reversed(parts)]
    while stack:
        parent, part = stack.pop()
        if isinstance(part, TextBlock):
            yield parent, part
        elif not is_skipped(part):
            stack += ((part, child) for child in reversed(part.content))


def _find_marked_boilerplate(
    page: Element, template_blocks: set[TextBlock]
) -> set[Element]:
    """Return link lists and elements marked up as boilerplate, except those wrapping the article.

    An element wraps the article if it is a form or contains the page's headline, and has more
    prose than the page has outside of boilerplate and ``template_blocks``.
    """
    prose_chars = Counter()
    content_chars = Counter()
    tags = defaultdict(set)
    is_link_only = {}
    has_title = {}
    for element in reversed(list(page.walk())):
        is_link_only[element] = True
        for block in (part for part in element.content if isinstance(part, TextBlock)):
            prose_chars[element] += (chars := len(block.text) - block.link_chars)
            content_chars[element] += chars * (block not in template_blocks)
            is_link_only[element] &= block.link_chars > _MENU_LINK_DENSITY * len(
                block.text
            )
        tags[element].add(element.tag)
        has_title[element] = element.tag in ("h1", "h2")
        for child in element.children:
            prose_chars[element] += prose_chars[child]
            content_chars[element] += content_chars[child] * (
                child.hint < BoilerplateHint.FURNITURE
            )
            is_link_only[element] &= is_link_only[child]
            tags[element] |= tags[child]
            has_title[element] |= has_title[child] and (
                not child.hint or _is_article_header(child)
            )

    def is_boilerplate(element: Element) -> bool:
        if element.hint < BoilerplateHint.FURNITURE:
            return element.tag in ("ol", "ul") and is_link_only[element]
        may_wrap_article = element.tag == "form" or not tags[element].isdisjoint(
            ("h1", "main")
        )
        if element.hint == BoilerplateHint.FURNITURE and not has_title[page]:
            may_wrap_article |= not tags[element].isdisjoint(("h2", "article"))
        return not may_wrap_article or prose_chars[element] <= content_chars[page]

    return set(filter(is_boilerplate, prose_chars))


def _is_article_header(element: Element) -> bool:
    """Return whether this is an article header (the headline), as opposed to a site header."""
    names = {element.tag, *element.names}
    context_names = {element.parent.tag, *element.parent.names, *names}
    return "header" in names and not _ARTICLE_NAMES.isdisjoint(context_names)


class PageWrapper:
    """Extracts the main text of the pages it was induced from. Duplicate pages count once."""

    def __init__(self, pages: Sequence[Element]):
        self._root = LayoutNode("body")
        self._slots: dict[Element, LayoutNode] = {}
        self._evidence = {self._root: LayoutNodeStats("body", BoilerplateHint.NONE)}
        self._furniture: set[Element] = set()
        page_counts = Counter(block for page in pages for block in set(page.blocks()))
        min_pages = max(
            MIN_PAGES_FOR_TEMPLATE_LINE, _MIN_CONSTANT_PAGE_RATIO * len(pages)
        )
        template_blocks = {
            block for block in page_counts if page_counts[block] >= min_pages
        }
        distinct_pages = {}
        for page in pages:
            self._align(page)
            self._furniture |= _find_marked_boilerplate(page, template_blocks)
            page_blocks = list(_read(page, page.content, self._furniture.__contains__))
            distinct_pages.setdefault(
                tuple(block for _, block in page_blocks), (page, page_blocks)
            )
        self._pages = len(distinct_pages)
        for page, page_blocks in distinct_pages.values():
            for node in {
                self._slots[element]
                for element in page.walk()
                if element in self._slots
            }:
                self._evidence[node].pages += 1
            for node, block in {
                (self._slots[element], block) for element, block in page_blocks
            }:
                self._evidence[node].texts[block] += 1
        self._weigh()
        self._scores = self._core_scores()

    def _align(self, page: Element) -> None:
        """Map each element to a layout node, inserting unmatched nodes into the wrapper tree."""
        stack = [build_layout_tree([page])]
        matches = dict(match_trees(stack[0], self._root))
        while stack:
            page_node = stack.pop()
            wrapper_node, position = matches[page_node], 0
            self._slots.update(dict.fromkeys(page_node.elements, wrapper_node))
            for child in page_node.children:
                if child in matches:
                    position = wrapper_node.children.index(matches[child], position)
                else:
                    new_node = matches[child] = LayoutNode(child.label)
                    self._evidence[new_node] = LayoutNodeStats(
                        child.elements[0].tag, child.elements[0].hint
                    )
                    wrapper_node.children.insert(position, new_node)
                position += 1
            stack += page_node.children

    def _of(self, element: Element) -> LayoutNodeStats:
        return self._evidence[self._slots[element]]

    def _is_constant(self, stats: LayoutNodeStats, block: TextBlock) -> bool:
        """Return whether the block appears in this layout node on nearly all pages.

        A few articles can share a line by chance, so more pages are required when the node also
        contains other text.
        """
        min_pages = (
            max(2, min(3, self._pages))
            if len(stats.texts) == 1
            else MIN_PAGES_FOR_TEMPLATE_LINE
        )
        return stats.texts[block] >= max(
            min_pages, _MIN_CONSTANT_PAGE_RATIO * stats.pages
        )

    def _weigh(self) -> None:
        """Aggregate statistics bottom-up. Relies on each node being inserted after its parent."""
        for node, stats in reversed(self._evidence.items()):
            stats.blocks = len(stats.texts)
            for block in stats.texts:
                stats.chars += len(block.text)
                stats.linked += block.link_chars
                if not self._is_constant(stats, block):
                    stats.varying += len(block.text) - block.link_chars
            stats.running, stats.first_is_constant = stats.varying, not stats.varying
            stats.first_is_heading = stats.tag in HEADING_TAGS
            if stats.first_is_heading and stats.varying:
                stats.title_rank, stats.is_title_proven = (
                    int(stats.tag[1]),
                    len(stats.texts) > 1,
                )
            for child_stats in map(self._evidence.get, node.children):
                if child_stats.is_menu or not child_stats.chars:
                    continue
                if not stats.chars:
                    stats.first_is_heading = child_stats.first_is_heading
                    stats.first_is_constant = child_stats.first_is_constant
                if child_stats.title_rank < stats.title_rank:
                    stats.title_rank, stats.is_title_proven = (
                        child_stats.title_rank,
                        child_stats.is_title_proven,
                    )
                stats.blocks += child_stats.blocks
                stats.chars += child_stats.chars
                stats.linked += child_stats.linked
                stats.varying += child_stats.varying
                stats.running += child_stats.running * (child_stats.tag in FLOW_TAGS)

    def _core_scores(self) -> dict[LayoutNode, float]:
        """Score each node by running text per page, with penalties and boosts passed down the tree."""
        multipliers, scores = {self._root: 1.0}, {}
        for node, stats in self._evidence.items():
            is_suspect = stats.hint or stats.is_template_box
            is_low_content = (
                stats.weight < _MIN_PROSE_CHARS and not stats.is_title_proven
            )
            if stats.is_menu or stats.hint and is_low_content:
                multipliers[node] = 0.0
            elif stats.tag in ("article", "main"):
                multipliers[node] = 1 / _SUSPECT_WEIGHT ** (1 + (stats.title_rank == 1))
            elif is_suspect:
                multipliers[node] *= _SUSPECT_WEIGHT
            multipliers.update(dict.fromkeys(node.children, multipliers[node]))
            scores[node] = multipliers[node] * stats.running / max(stats.pages, 1)
        return scores

    def _is_content(self, element: Element) -> bool:
        is_candidate = element in self._slots and element not in self._furniture
        return is_candidate and not self._of(element).is_menu

    def _core(self, page: Element) -> Element:
        """Return the page's highest-scoring container, breaking ties by number of content parts."""
        candidates, stack = [], [page]
        while stack:
            candidates.append(stack.pop())
            stack += filter(self._is_content, reversed(candidates[-1].children))
        containers = (element for element in candidates if element.tag not in FLOW_TAGS)
        return max(
            containers,
            key=lambda element: (
                self._scores[self._slots[element]],
                len(element.content),
            ),
        )

    def _belongs(
        self, part: _ContentNode, branch: Element, is_before: bool, title_rank: int
    ) -> bool:
        """Return whether a sibling of ``branch``, which contains the article so far, extends it."""
        branch_stats = self._of(branch)
        is_untitled = title_rank == _NO_HEADING_RANK
        if isinstance(part, TextBlock):
            is_long = len(part.text) - part.link_chars >= _MIN_PROSE_CHARS
            return is_long and not self._is_constant(self._of(branch.parent), part)
        if not self._is_content(part) or not (stats := self._of(part)).varying:
            return False
        if is_before and stats.title_rank < title_rank:
            return not stats.hint or stats.is_title_proven or _is_article_header(part)
        if part.tag in FLOW_TAGS:
            return stats.is_prose or is_untitled and not stats.hint
        if stats is branch_stats or part.tag == branch.tag == "section":
            return True
        if (
            stats.hint
            or stats.is_template_box
            or not is_untitled
            and part.label != branch.label
        ):
            return False
        is_next_section = (
            stats.first_is_heading
            and stats.title_rank <= title_rank + 1 < _NO_HEADING_RANK
        )
        # Once the article has a title, a container with a single paragraph is treated as an aside.
        is_aside = (
            not is_untitled
            and stats.blocks <= stats.pages
            and branch_stats.blocks > 2 * branch_stats.pages
        )
        has_enough_text = stats.weight >= _SIBLING_RATIO * branch_stats.weight
        return is_next_section and not is_before or has_enough_text and not is_aside

    def _title_rank(self, part: _ContentNode) -> int:
        is_content_element = isinstance(part, Element) and self._is_content(part)
        return self._of(part).title_rank if is_content_element else _NO_HEADING_RANK

    def _is_template_box(self, part: _ContentNode) -> bool:
        return part in self._slots and self._of(part).is_template_box

    def _article(self, page: Element) -> list[tuple[Element, Sequence[_ContentNode]]]:
        """Return the article as ``(parent, consecutive sibling parts)`` pairs, in document order.

        An ``article`` element is included in full and extended only to add a missing headline.
        Within a ``main`` element, only site widgets are excluded.
        """
        path = [self._core(page)]
        while path[-1].parent:
            path.append(path[-1].parent)
        article_levels = [
            i for i, element in enumerate(path) if element.tag == "article"
        ]
        main_level = next(
            (i for i, element in enumerate(path) if element.tag == "main"), 0
        )
        start_level = max(article_levels, default=0)
        stats = self._of(path[start_level])
        title_rank = (
            stats.title_rank
            if stats.first_is_heading or stats.title_rank == 1
            else _NO_HEADING_RANK
        )

        def should_include(part: _ContentNode, level: int, is_before: bool) -> bool:
            belongs = self._belongs(part, path[level], is_before, title_rank)
            if article_levels:
                return (
                    belongs and is_before and self._title_rank(part) == 1 < title_rank
                )
            return belongs or level < main_level and not self._is_template_box(part)

        leading = []
        trailing = [(path[start_level], path[start_level].content)]
        for level, parent in enumerate(path[start_level + 1 :], start_level):
            parts, branch_idx = parent.content, parent.content.index(path[level])
            included = [
                i
                for i, part in enumerate(parts)
                if i == branch_idx or should_include(part, level, i < branch_idx)
            ]
            leading.append((parent, parts[included[0] : branch_idx]))
            trailing.append((parent, parts[branch_idx + 1 : included[-1] + 1]))
            title_rank = min(
                [title_rank, *map(self._title_rank, parts[included[0] : branch_idx])]
            )
        return leading[::-1] + trailing

    def _article_blocks(self, page: Element) -> Iterator[tuple[Element, TextBlock]]:
        """Yield the article's blocks. Prose overrides boilerplate hints, and headers keep headings."""
        header_elements = set()

        def is_skipped(element: Element) -> bool:
            if not self._is_content(element):
                return True
            stats = self._of(element)
            if element.tag in HEADING_TAGS or stats.is_prose:
                return False
            if element.parent in header_elements or "header" in {
                element.tag,
                *element.names,
            }:
                header_elements.add(element)
                is_headline = stats.is_title_proven or _is_article_header(element)
                return element.parent is page and not is_headline
            return stats.hint > BoilerplateHint.NONE

        for parent, parts in self._article(page):
            yield from (
                pair
                for pair in _read(parent, parts, is_skipped)
                if pair[0] not in header_elements
            )

    def main_text(self, page: Element) -> str:
        """Return the page's article text with template blocks removed.

        A constant heading is kept if content follows it. A mostly constant article is treated as a
        near-duplicate of the other pages and returned in full.
        """
        blocks, is_template = [], True
        for element, block in reversed(list(self._article_blocks(page))):
            is_content_heading = (
                element.tag == "h1" or element.tag in HEADING_TAGS and not is_template
            )
            is_template = not is_content_heading and self._is_constant(
                self._of(element), block
            )
            blocks.append((block.text, is_template))
        constant_chars = sum(len(text) for text, is_template in blocks if is_template)
        is_near_duplicate = constant_chars > _TEMPLATE_TEXT_RATIO * sum(
            len(text) for text, _ in blocks
        )
        return "\n\n".join(
            text
            for text, is_template in blocks[::-1]
            if is_near_duplicate or not is_template
        )
