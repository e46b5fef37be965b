"""Lenient HTML parser that extracts only the block structure and text of a page."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from duebook.llm.markup_hints import BoilerplateHint, hint_of, split_identifier

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Text content elements, as opposed to page layout elements.
FLOW_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav "
    "section table td th tr".split()
)
# Closed only by their own end tag. Other skipped elements also close when an ancestor closes.
_RAW_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)
_NON_CONTENT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas object select svg video".split()
)
# Inline elements are not tree nodes, so those with a hidden or ad name are dropped during parsing.
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup".split())
_HIDDEN_INLINE_NAMES = frozenset("ad ads advert advertisement hidden sponsored".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": FLOW_TAGS | _LAYOUT_TAGS,
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
    "tr": {"tr"},
    **dict.fromkeys(HEADING_TAGS, FLOW_TAGS),
}

_WHITESPACE_PATTERN = re.compile(r"\s{2,}|[^\S ]")
_LAYOUT_SCAN_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({'|'.join(sorted(_RAW_TEXT_TAGS))})\b.*?(?:</\1|\Z)"
    rf"|(/?)({'|'.join(sorted(_LAYOUT_TAGS | FLOW_TAGS))})(\s[^<>]*)?>)",
    re.IGNORECASE | re.DOTALL,
)
_FIRST_CLASS_PATTERN = re.compile(r"""\sclass\s*=[\s"']*([^\s"']*)""", re.IGNORECASE)


class TextBlock(NamedTuple):
    """Contiguous text between two block boundaries."""

    text: str
    link_chars: int


@dataclass(eq=False)
class Element:
    """A block-level DOM node.

    ``label`` combines the tag, first class and boilerplate hint. ``names`` holds the tokens from
    the class, id and role attributes.
    """

    tag: str
    label: str
    names: frozenset[str] = frozenset()
    hint: BoilerplateHint = BoilerplateHint.NONE
    parent: Element | None = field(default=None, repr=False)
    content: list[Element | TextBlock] = field(default_factory=list, repr=False)
    children: list[Element] = field(default_factory=list, repr=False)

    def walk(self) -> Iterator[Element]:
        """Yield this element and its descendants in document order."""
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack += reversed(element.children)

    def blocks(self) -> Iterator[TextBlock]:
        stack: list[Element | TextBlock] = [self]
        while stack:
            if isinstance(node := stack.pop(), TextBlock):
                yield node
            else:
                stack += reversed(node.content)


def _build_element(tag: str, attributes: dict[str, str | None]) -> Element:
    if not attributes and tag in FLOW_TAGS:
        return Element(tag, tag)
    classes, element_id, role = (
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    names = split_identifier(f"{classes} {element_id} {role}")
    hint = hint_of(tag, f"{classes} {role}", element_id)
    if "hidden" in attributes or "display:none" in (
        attributes.get("style") or ""
    ).replace(" ", ""):
        names = [*names, "hidden"]
        hint = BoilerplateHint.FOREIGN
    # Strip long numbers from classes: they are page-specific record IDs, not element types.
    label = ".".join([tag, *re.sub(r"\d{3,}", "", classes).split()[:1]]) + "!" * hint
    return Element(tag, label, frozenset(names), hint)


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in _INLINE_TAGS and attributes.keys() - {"href"}:
        return not _HIDDEN_INLINE_NAMES.isdisjoint(
            _build_element(tag, attributes).names
        )
    return tag in _NON_CONTENT_TAGS


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Element("body", "body")
        self._open = [self.root]
        self._open_tags: Counter[str] = Counter()
        self._unseen_tag = ""
        self._open_unseen: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._link_chars = False, 0

    def _close_innermost(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag

    def end_block(self) -> None:
        if text := _WHITESPACE_PATTERN.sub(" ", "".join(self._pieces)).strip():
            self._open[-1].content.append(
                TextBlock(text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen_tag:
            self._open_unseen[tag] += 1
        elif _is_hidden(tag, dict(attrs)):
            self._unseen_tag, self._open_unseen = tag, Counter([tag])
        elif tag in FLOW_TAGS or tag in _LAYOUT_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].tag, ()):
                self._close_innermost()
            if tag not in _VOID_TAGS:
                element = _build_element(tag, dict(attrs))
                element.parent = self._open[-1]
                self._open[-1].content.append(element)
                self._open[-1].children.append(element)
                self._open.append(element)
                self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in dict(attrs)
        elif tag == "br":
            self._pieces.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unseen_tag and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            if not self._open_unseen[self._unseen_tag]:
                self._unseen_tag = ""
        elif self._open_tags[tag] and self._unseen_tag not in _RAW_TEXT_TAGS:
            self.end_block()
            self._unseen_tag, self._in_link = "", False
            while self._close_innermost() != tag:
                continue
        elif tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._unseen_tag:
            self._pieces.append(data)
            self._link_chars += len(data) * self._in_link

    def parse_html_declaration(self, i: int) -> int:
        """Skip all ``<!...>`` declarations, since some Python versions raise on unknown ones."""
        return self.parse_bogus_comment(i)


def parse_html(html: str) -> Element:
    """Parse HTML into a block tree, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Replace oversized numeric references: they are invalid, and thousands of digits would raise.
    parser.feed(re.sub(r"&#\d{20,};?", "�", html))
    parser.close()
    parser.end_block()
    return parser.root


@lru_cache(maxsize=4096)
def _extract_tag_label(tag: str, attributes: str) -> str:
    class_match = _FIRST_CLASS_PATTERN.search(attributes)
    return _build_element(tag, {"class": class_match and class_match[1]}).label


def layout_signature(html: str) -> int:
    """Hash the set of label paths in a page, using a regex scan instead of a full parse.

    The hash ignores text, plain paragraphs, headings and lists, and how often an element repeats.
    """
    stack = [("", 0)]
    open_tag_counts = Counter()
    path_hashes = set()
    for _, is_end_tag, tag, attributes in _LAYOUT_SCAN_PATTERN.findall(html):
        tag = tag.lower()
        if is_end_tag:
            closed_tag = "" if open_tag_counts[tag] else tag
            while closed_tag != tag:
                closed_tag, _ = stack.pop()
                open_tag_counts[closed_tag] -= 1
        elif (
            label := _extract_tag_label(tag, attributes)
        ) != tag or tag in _LAYOUT_TAGS:
            path_hashes.add(
                path_hash := xxh3_64_intdigest(label.encode(), stack[-1][1])
            )
            if tag in _LAYOUT_TAGS:
                stack.append((tag, path_hash))
                open_tag_counts[tag] += 1
    return sum(path_hashes) % 2**63
