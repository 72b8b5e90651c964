"""Columnar representation of the DOM nodes in a batch of pages, with feature extraction and constrained decoding."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from claimloom.llm import markup
from claimloom.llm.dom import NODE_FIELDS, TEXT, Dom


class DomForest:
    """The DOM trees of a batch of pages, with nodes indexed consecutively in document order.

    Each subtree is a contiguous index range, so subtree totals can be computed from prefix sums.
    """

    def __init__(self, pages: Sequence[str]) -> None:
        trees = [Dom(html) for html in pages]
        sizes = np.array([len(tree.nodes) for tree in trees])
        values = np.fromiter(
            chain.from_iterable(node for tree in trees for node in tree.nodes), np.int64
        )
        self._fields = dict(
            zip(NODE_FIELDS, values.reshape(-1, len(NODE_FIELDS)).T.copy())
        )
        self._roots = np.cumsum(sizes) - sizes
        self._number = np.arange(sizes.sum())
        self.page = np.repeat(np.arange(len(trees)), sizes)
        self._root = self._roots[self.page]
        self._parent, self._end = (
            self._fields[name] + self._root for name in ("parent", "end")
        )
        self.leaves = np.flatnonzero(self._fields["kind"] == TEXT)
        self.texts = [text for tree in trees for text in tree.texts.values()]

    def holding(self, leaves: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes whose subtree contains any of `leaves`."""
        return self._below(np.bincount(leaves, minlength=len(self._number))) > 0

    def declared_leaves(self) -> np.ndarray:
        """Return the non-boilerplate leaves inside the article element, for pages that have exactly one."""
        is_article = self._is("article")
        in_single_article = (self._below(is_article)[self._root] == 1) & (
            self._above(is_article) > 0
        )
        is_boilerplate = self._is_furniture() & (self._below(is_article) == 0)
        return self.leaves[
            (in_single_article & (self._above(is_boilerplate) == 0))[self.leaves]
        ]

    def features(self) -> np.ndarray:
        """Return one feature row per node, covering subtree density, markup, depth, siblings and page position."""
        columns = [*self._density(), *self._markup(), *self._siblings(), *self._place()]
        return np.ascontiguousarray(np.array(columns, np.float32).T)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely node selection in which no node is selected without its parent.

        A node's score is its log odds plus the positive scores of its children. High-confidence paragraphs can thus
        outweigh an uncertain container, while uncertain lines inside an obvious sidebar are dropped with it.
        """
        scores = log_odds.tolist()
        parents = self._parent.tolist()
        for node in range(len(scores) - 1, 0, -1):
            if scores[node] > 0 and parents[node] != node:
                scores[parents[node]] += scores[node]
        return self._above(np.array(scores) <= 0) == 0

    def _density(self) -> list[np.ndarray]:
        chars, link_chars, controls = (
            self._below(self._fields[name])
            for name in ("chars", "link_chars", "controls")
        )
        blocks = self._below(self._is("text"))
        link_density = _safe_ratio(link_chars, chars)
        subtree_features = [
            chars,
            blocks,
            link_density,
            controls,
            _safe_ratio(chars, blocks),
            _safe_ratio(chars, self._end - self._number),
        ]
        container = self._box()
        return [
            *subtree_features,
            _safe_ratio(chars, chars[self._root]),
            _safe_ratio(chars, chars[container]),
            link_density[container],
            controls[container],
        ]

    def _markup(self) -> list[np.ndarray]:
        element = self._element()
        kinds = [self._is(kind)[element] for kind in markup.KINDS[1:]]
        flags = [self._has(flag)[element] for flag in markup.MARKS]
        regions = [self._is("article"), self._is("main"), self._has(markup.CONTENT)]
        region_counts = [
            count(region) for region in regions for count in (self._above, self._below)
        ]
        return [
            self._is("text"),
            *kinds,
            *flags,
            *region_counts,
            self._below(self._is("article"))[self._root],
        ]

    def _siblings(self) -> list[np.ndarray]:
        element, container = self._element(), self._box()
        child_counts = np.bincount(self._parent, minlength=len(element))
        style_keys = self._parent * len(element) + self._fields["style"]
        _, style_group, group_sizes = np.unique(
            style_keys, return_inverse=True, return_counts=True
        )
        is_card = (group_sizes[style_group] > 1) & (child_counts > 1)
        relative_position = _safe_ratio(
            element - container, self._end[container] - container
        )
        return [
            self._fields["depth"],
            child_counts,
            child_counts[container],
            group_sizes[style_group][element],
            self._above(is_card),
            relative_position,
        ]

    def _place(self) -> list[np.ndarray]:
        """Compute position features relative to the headline and the *core*, the container with most direct prose."""
        is_boilerplate = self._is_furniture()
        is_header = self._is("header") | self._has(markup.HEADER)
        prose_score = (
            self._fields["chars"] - self._fields["link_chars"]
        ) * 0.01 ** self._above(is_boilerplate)
        core = self._best(np.bincount(self._box(), prose_score, len(prose_score)))
        headline_score = self._is("headline") * self._below(
            np.ceil(prose_score).astype(np.int64)
        )
        contains_core = self._around(core)
        headline = self._best(
            (headline_score > 0)
            * (
                self._above(contains_core)
                + _safe_ratio(headline_score, headline_score + 1)
            )
        )
        has_headline = headline_score[headline] > 0

        columns = [
            has_headline,
            self._above(is_boilerplate & ~contains_core),
            self._above(is_header & ~contains_core),
        ]
        for target in (core, np.where(has_headline, headline, core)):
            contains_target = self._around(target)
            common_ancestor_depth = self._above(contains_target) - 1
            columns += [
                contains_target,
                self._fields["depth"][target] - common_ancestor_depth,
                self._fields["depth"] - common_ancestor_depth,
            ]
            columns.append(
                (self._number >= self._end[target]).astype(int) - (self._end <= target)
            )
        content_chars = self._below(
            self._fields["chars"] * (self._above(is_boilerplate & ~contains_core) == 0)
        )
        core_to_headline = (
            self._fields["depth"][core] - self._above(contains_core)[headline]
        )
        return [
            *columns,
            _safe_ratio(content_chars, content_chars[self._root]),
            core_to_headline,
        ]

    def _is(self, kind: str) -> np.ndarray:
        return self._fields["kind"] == markup.KINDS.index(kind)

    def _has(self, flags: int) -> np.ndarray:
        return self._fields["marks"] & flags > 0

    def _is_furniture(self) -> np.ndarray:
        return self._is("furniture") | self._has(markup.FURNITURE | markup.HIDDEN)

    def _element(self) -> np.ndarray:
        """Return each node's own index, or its parent element's index for text leaves."""
        return np.where(self._is("text"), self._parent, self._number)

    def _box(self) -> np.ndarray:
        """Return each node's container: its parent, or its grandparent if the parent is a paragraph or heading."""
        is_text_element = (
            self._is("paragraph") | self._is("headline") | self._is("heading")
        )
        return np.where(
            is_text_element[self._parent], self._parent[self._parent], self._parent
        )

    def _below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` over each node's subtree."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self._end] - prefix_sums[:-1]

    def _above(self, mask: np.ndarray) -> np.ndarray:
        """Count the nodes set in `mask` on the path from the root to each node, inclusive."""
        return np.cumsum(
            mask - np.bincount(self._end[mask], minlength=len(mask) + 1)[:-1]
        )

    def _around(self, target: np.ndarray) -> np.ndarray:
        return (self._number <= target) & (target < self._end)

    def _best(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the argmax of `values` over its page, breaking ties by lowest index."""
        is_max = values == np.maximum.reduceat(values, self._roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self._number, len(values)), self._roots
        )[self.page]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
