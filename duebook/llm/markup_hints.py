"""Boilerplate hints derived from an element's tag, classes, id and role.

Ads and comments vary between pages, so varying text is not necessarily main content. Only markup
distinguishes them from an article, so their hints are trusted. Most other names are weak signals
that are confirmed or rejected by comparing the element's text across aligned pages.
"""

from __future__ import annotations

import re
from enum import IntEnum
from functools import lru_cache


class BoilerplateHint(IntEnum):
    """How strongly the markup indicates boilerplate.

    A name such as ``sidebar-left`` is FURNITURE, but may also label a container for the whole page.
    """

    NONE = 0
    SUSPECT = 1
    FURNITURE = 2
    FOREIGN = 3


_TAG_HINTS = {
    "header": BoilerplateHint.SUSPECT,
    "form": BoilerplateHint.FURNITURE,
} | dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), BoilerplateHint.FOREIGN)
# Keywords in classes, ids and roles. Strong words indicate boilerplate in any name, conditional
# words only if the rest of the name is generic, and weak words are never sufficient on their own.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments replies sponsor sponsored".split()
)
_CONDITIONAL_BOILERPLATE_WORDS = frozenset(
    "complementary consent contentinfo cookie footer hidden menu modal nav navbar navigation "
    "newsletter popup promo sidebar".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs cookies header masthead notice pagination related share social "
    "subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box col column container inner left list main page primary reader right "
    "secondary section site slot top user wrap wrapper".split()
)
# Prefixes and suffixes that describe an element's topic or state rather than its type.
_QUALIFIER_WORDS = frozenset("category format has no tag topic with without".split())
_STATE_WORDS = frozenset("closed disabled enabled free off on open".split())
# The ids of these elements are often anchors generated from the heading text.
_ANCHOR_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p section".split())

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def split_identifier(name: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(name)]


def _classify_name(name: str, may_be_anchor: bool = False) -> BoilerplateHint:
    words = split_identifier(name)
    other_words = (
        set(words)
        - _STRONG_BOILERPLATE_WORDS
        - _CONDITIONAL_BOILERPLATE_WORDS
        - _WEAK_BOILERPLATE_WORDS
    )
    is_generic = other_words <= _LAYOUT_WORDS
    if other_words == set(words) or may_be_anchor and not is_generic:
        return BoilerplateHint.NONE
    if words[0] in _QUALIFIER_WORDS or words[-1] in _STATE_WORDS:
        return BoilerplateHint.NONE
    if _STRONG_BOILERPLATE_WORDS.intersection(words):
        return BoilerplateHint.FOREIGN
    return (
        BoilerplateHint.FURNITURE
        if is_generic and _CONDITIONAL_BOILERPLATE_WORDS.intersection(words)
        else BoilerplateHint.SUSPECT
    )


@lru_cache(maxsize=4096)
def hint_of(tag: str, classes_and_roles: str, own_id: str) -> BoilerplateHint:
    id_hint = _classify_name(own_id, may_be_anchor=tag in _ANCHOR_TAGS)
    return max(
        _TAG_HINTS.get(tag, BoilerplateHint.NONE),
        id_hint,
        *map(_classify_name, classes_and_roles.split()),
    )
