"""Classify HTML elements by tag and by common keywords in their class, id and role attributes."""

from __future__ import annotations

import re
from functools import lru_cache

# Block-level elements, grouped by role. All other standard elements are treated as inline.
BLOCK_KINDS = {
    "text": (),
    "box": (
        "div",
        "section",
        "center",
        "details",
        "summary",
        "hgroup",
        "address",
        "fieldset",
        "figure",
    ),
    "paragraph": ("p", "blockquote", "pre", "figcaption"),
    "headline": ("h1",),
    "heading": ("h2", "h3", "h4", "h5", "h6", "legend", "caption"),
    "list": ("ul", "ol", "dl", "li", "dt", "dd"),
    "table": ("table", "thead", "tbody", "tfoot", "tr", "td", "th"),
    "article": ("article",),
    "main": ("main",),
    "header": ("header",),
    "furniture": ("nav", "menu", "aside", "footer", "form", "dialog"),
}
# Void elements, the subset that causes a line break, and elements whose content is never rendered as prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
LINE_BREAK_TAGS = frozenset(("br", "hr"))
NON_TEXT_TAGS = frozenset(
    "script style title noscript template iframe textarea select svg object video audio canvas".split()
)
CONTROL_TAGS = frozenset("input button select textarea label".split())

# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords that sites commonly use to name page regions.
REGION_KEYWORDS = {
    "content": "article body content entry main post prose story text".split(),
    "header": "head header masthead top topbar".split(),
    "menu": "breadcrumb crumbs menu nav navbar navigation pager pagination skip toolbar".split(),
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal".split(),
    "sidebar": "aside complementary rail side sidebar widget".split(),
    "related": "more popular recommended related share sharing social tags teaser trending".split(),
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice overlay popup privacy".split(),
    "advert": "ad adslot advert advertisement advertising banner promo promotion sponsor sponsored".split(),
    "form": "form login newsletter search signup subscribe".split(),
    "comments": "comment commentlist discussion feedback replies reply respond response thread".split(),
}

KINDS = list(BLOCK_KINDS)
KIND_BY_TAG = {
    tag: kind_index
    for kind_index, tags in enumerate(BLOCK_KINDS.values())
    for tag in tags
}
CONTENT, HEADER, FURNITURE, HIDDEN = MARKS = (1, 2, 4, 8)

_MARK_BY_KEYWORD = {
    variant: {"content": CONTENT, "header": HEADER}.get(region, FURNITURE)
    for region, keywords in REGION_KEYWORDS.items()
    for keyword in keywords
    for variant in (keyword, f"{keyword}s")
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as "has-sidebar" or "tag-privacy" describe the page's layout or topic, not the element.
_METADATA_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")


@lru_cache(maxsize=4_096)
def read_attributes(source: str) -> tuple[int, str]:
    """Parse a tag's attributes and return its `MARKS` bitmask and class attribute."""
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    identifiers = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    flags = sum(
        {
            _MARK_BY_KEYWORD.get(word.lower(), 0)
            for word in _WORD_PATTERN.findall(
                _METADATA_CLASS_PATTERN.sub("", identifiers)
            )
        }
    )
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    ):
        flags |= HIDDEN
    return flags, attributes.get("class", "")
