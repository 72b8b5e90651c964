"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from claimloom.llm import markup

NODE_FIELDS = (
    "parent",
    "end",
    "depth",
    "kind",
    "marks",
    "style",
    "chars",
    "link_chars",
    "controls",
)
TEXT = markup.KINDS.index("text")
BOX = markup.KINDS.index("box")

_END = NODE_FIELDS.index("end")
_CONTROLS = NODE_FIELDS.index("controls")
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE)
    for tag in markup.NON_TEXT_TAGS
}
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Dom:
    """A parsed page. `nodes` holds each node's `NODE_FIELDS` in document order; `texts` maps leaf indices to text.

    Node 0 is the root, and a node's subtree extends to its `end` (exclusive). Elements with the same tag and class
    share a `style`. Inline elements do not create nodes, but text in links, controls and inline boilerplate counts
    towards `link_chars`. Parsing time is linear in the page length, regardless of nesting depth.
    """

    def __init__(self, html: str) -> None:
        self.nodes = [[0, 0, 0, BOX, 0, 0, 0, 0, 0]]
        self.texts: dict[int, str] = {}
        self._open, self._open_tags = [("", 0)], Counter()
        self._styles: dict[tuple[str, str], int] = {}
        self._parts: list[str] = []
        self._link_chars = 0
        self._link_tag = ""
        self._link_depth = 0
        self._never_closed: set[str] = set()

        position = 0
        while token := _MARKUP_PATTERN.search(html, position):
            if token.start() > position:
                self._add_text(html[position : token.start()])
            position, (closing, tag, attributes) = token.end(), token.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag := tag.lower(), attributes)
                if tag in markup.NON_TEXT_TAGS and not attributes.endswith("/"):
                    position = self._skip(html, position, tag)
        self._add_text(html[position:])
        while self._open:
            self._close()

    def _skip(self, html: str, position: int, tag: str) -> int:
        """Return the offset after a non-text element. If unclosed, only script and style run to the end of the page."""
        if tag not in self._never_closed and (
            end_tag := _END_TAG_PATTERNS[tag].search(html, position)
        ):
            return end_tag.end()
        self._never_closed.add(tag)
        return len(html) if tag in ("script", "style") else position

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in markup.CONTROL_TAGS:
            self.nodes[self._open[-1][1]][_CONTROLS] += 1
        if tag in markup.KIND_BY_TAG or "-" in tag:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in markup.IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            flags, class_names = markup.read_attributes(attributes)
            style = self._styles.setdefault((tag, class_names), len(self._styles) + 1)
            kind = markup.KIND_BY_TAG.get(tag, BOX)
            self.nodes.append(
                [self._open[-1][1], 0, len(self._open), kind, flags, style, 0, 0, 0]
            )
            self._open.append((tag, len(self.nodes) - 1))
            self._open_tags[tag] += 1
        elif tag in markup.LINE_BREAK_TAGS:
            self._end_block()
        elif (
            not self._link_tag
            and tag not in markup.VOID_TAGS
            and tag not in markup.NON_TEXT_TAGS
        ):
            if (
                tag == "a"
                or tag in markup.CONTROL_TAGS
                or markup.read_attributes(attributes)[0] >= markup.FURNITURE
            ):
                self._link_tag, self._link_depth = tag, len(self._open)

    def _end_tag(self, tag: str) -> None:
        if tag == self._link_tag:
            self._link_tag = ""
        elif self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def _close(self) -> str:
        self._end_block()
        tag, node_index = self._open.pop()
        self._open_tags[tag] -= 1
        self.nodes[node_index][_END] = len(self.nodes)
        if len(self._open) < self._link_depth:
            self._link_tag = ""
        return tag

    def _add_text(self, raw_text: str) -> None:
        text = (
            unescape(_OVERLONG_CHAR_REF_PATTERN.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._parts.append(text)
        if self._link_tag:
            self._link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            node_index = len(self.nodes)
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                [
                    self._open[-1][1],
                    node_index + 1,
                    len(self._open),
                    TEXT,
                    0,
                    0,
                    len(text),
                    link_chars,
                    0,
                ]
            )
            self.texts[node_index] = text
        self._parts, self._link_chars = [], 0
