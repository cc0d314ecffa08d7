"""Node features for the classifier: markup, subtree text density, page position and sibling context.

No feature depends on the words in the text, so the model is language-agnostic.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from awardlens.llm.html.dom import Node
from awardlens.llm.html.markers import FLAG_MASKS, FLAGS, flags_of
from awardlens.llm.tasks import lengths_to_offsets, find_run_offsets


class TreeBatch:
    """Nodes from multiple pages stored as arrays, so operations on each tree level are vectorized across pages."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        self.roots = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.parents = self.roots + np.array([node.parent for node in self.nodes])
        depths = [0] * len(self.nodes)
        for index, parent in enumerate(self.parents.tolist()):
            depths[index] = depths[parent] + (parent != index)
        self.depths = np.array(depths)
        order = np.argsort(self.depths, kind="stable")
        self.levels = [
            order[start:end]
            for start, end in pairwise(find_run_offsets(self.depths[order]))
        ][1:]

    def upward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate bottom-up, combining each node's value with those of all its descendants."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parents[level], values[level])
        return values

    def downward(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Propagate top-down, combining each node's value with those of all its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parents, values * (self.depths > 0), len(self.nodes))

    def before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum within each page, in document order."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.roots]


def compute_node_features(trees: TreeBatch) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    parents, roots = trees.parents, trees.roots
    flags = np.array([flags_of(node.tag, node.attributes) for node in trees.nodes])
    inherited_flags = trees.downward(flags, np.bitwise_or)
    subtree_flags = trees.upward(flags, np.bitwise_or)
    node_chars = np.array([len(node.text.strip()) for node in trees.nodes], float)
    node_link_chars = np.array([node.link_chars for node in trees.nodes], float)
    node_punctuation = np.array(
        [node.text.count(".") + node.text.count(",") for node in trees.nodes], float
    )
    chars, link_chars, punctuation = map(
        trees.upward, (node_chars, node_link_chars, node_punctuation)
    )
    leaf_count = trees.upward(np.sign(node_chars))
    subtree_size = trees.upward(np.ones(len(flags)))

    # An article wrapper may be named after the boilerplate it also contains, or be a page-wide form.
    contains_article = _has_any_flag(subtree_flags, "main") | _has_any_flag(
        subtree_flags, "title"
    ) & (chars > chars[roots] / 2)
    is_wrapper = contains_article | _has_any_flag(flags, "modifier", "chiefly_content")
    is_boilerplate = (
        _has_any_flag(flags, "furniture", "hidden")
        | _has_any_flag(flags, "advert", "clutter", "form") & ~is_wrapper
    )
    in_boilerplate = trees.downward(is_boilerplate, np.logical_or)
    node_content_chars = (node_chars - node_link_chars) * ~in_boilerplate
    content_chars = trees.upward(node_content_chars)
    titles = (_has_any_flag(flags, "title") & ~in_boilerplate).astype(float)
    is_article = _has_any_flag(flags, "article") & ~in_boilerplate & (content_chars > 0)
    has_title = trees.upward(titles * (content_chars > 0)) > 0
    sibling_count = trees.over_children(np.ones(len(flags)))[parents]
    paragraph_chars = trees.over_children(
        content_chars * _has_any_flag(flags, "paragraph", "text")
    ) * ~_has_any_flag(flags, "paragraph")
    max_paragraph_chars = np.maximum.reduceat(
        paragraph_chars, trees.offsets[:-1]
    ).repeat(np.diff(trees.offsets))
    paragraph_ratio = _safe_ratio(paragraph_chars, max_paragraph_chars)
    link_density = _safe_ratio(link_chars, chars)
    below_root = trees.depths > 0
    return np.array(
        [
            # Markup of the node, its ancestors, its descendants and the page.
            *(_has_any_flag(flags, name) for name in FLAGS),
            *(_has_any_flag(inherited_flags, name) for name in FLAGS),
            is_boilerplate,
            in_boilerplate,
            has_title,
            trees.upward(titles) > 0,
            _has_any_flag(flags[parents], "paragraph"),
            has_title[parents] & below_root[parents],
            trees.downward(
                is_article * _safe_ratio(content_chars, content_chars[roots]),
                np.maximum,
            ),
            trees.downward(is_article & has_title, np.logical_or),
            trees.upward(is_article, np.logical_or),
            trees.upward(is_article, np.logical_or)[roots]
            & ~_has_any_flag(inherited_flags | subtree_flags, "article"),
            _has_any_flag(subtree_flags[roots], "main")
            & ~_has_any_flag(inherited_flags | subtree_flags, "main"),
            _has_any_flag(subtree_flags[roots], "content")
            & ~_has_any_flag(inherited_flags | subtree_flags, "content"),
            # Subtree text density.
            chars,
            content_chars,
            leaf_count,
            link_density,
            _safe_ratio(punctuation, chars),
            _safe_ratio(chars, leaf_count),
            _safe_ratio(chars, subtree_size),
            _safe_ratio(content_chars, content_chars[roots]),
            trees.upward(paragraph_ratio, np.maximum),
            # Position on the page.
            trees.depths,
            trees.before(titles),
            trees.upward(titles)[roots] - trees.before(titles),
            _safe_ratio(trees.before(node_content_chars), content_chars[roots]),
            trees.downward(paragraph_ratio, np.maximum),
            trees.downward(link_density * (leaf_count > 1) * below_root, np.maximum),
            trees.downward(
                trees.over_children(titles) * (content_chars > 0) * below_root,
                np.maximum,
            ),
            trees.downward(
                1.0 * (trees.upward(paragraph_ratio, np.maximum) < 1), np.add
            ),
            _has_any_flag(inherited_flags, "header", "banner")
            & ~_has_any_flag(inherited_flags, "article", "main", "content"),
            # Sibling context.
            sibling_count,
            link_density[parents],
            paragraph_ratio[parents],
            _safe_ratio(content_chars, content_chars[parents]),
            _safe_ratio(chars[parents] - chars, sibling_count - 1),
            _safe_ratio(content_chars[parents], content_chars[roots]),
        ],
        np.float32,
    )


def _has_any_flag(flags: np.ndarray, *names: str) -> np.ndarray:
    return flags & sum(FLAG_MASKS[name] for name in names) > 0


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
