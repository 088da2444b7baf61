"""Vectorized DOM feature extraction and tree-consistent content node selection for batches of pages."""

import numpy as np

from daytally.llm.batches import lengths_to_offsets
from daytally.llm.dom import NodeFlag, Nodes

# Only a block's characters in excess of this length count as prose.
_SHORT_BLOCK = 20


class Trees:
    """Array representation of parsed pages, with aggregations over subtrees and ancestors."""

    def __init__(self, nodes: Nodes):
        (
            self.roots,
            self.parents,
            self.depths,
            self.ends,
            self.marks,
            self.link_chars,
        ) = (
            np.array(values, np.int64)
            for values in (
                nodes.roots,
                nodes.parents,
                nodes.depths,
                nodes.ends,
                nodes.marks,
                nodes.link_chars,
            )
        )
        self.chars = np.fromiter(map(len, nodes.texts), np.int64, len(nodes.texts))
        self.index = np.arange(len(self.chars))
        self.page = np.searchsorted(self.roots, self.index, "right") - 1

    def has(self, flags: NodeFlag) -> np.ndarray:
        """Return a mask of nodes that have any of the given flags."""
        return self.marks & int(flags) > 0

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def inside(self, mask: np.ndarray) -> np.ndarray:
        """Extend a node mask to include all descendants of the selected nodes."""
        return (
            np.cumsum(mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1])
            > 0
        )

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's children."""
        return np.bincount(self.parents, values * (self.depths > 0), len(values))

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value in each node's page."""
        return np.maximum.reduceat(values, self.roots)[self.page]

    def in_clutter(self) -> np.ndarray:
        """Return a mask of nodes within boilerplate elements. Content wrappers and headlines are not boilerplate."""
        in_article = self.inside(self.has(NodeFlag.ARTICLE | NodeFlag.MAIN))
        num_titles = self.below(self.has(NodeFlag.TITLE))
        prose = self.below(self.prose())
        has_most_prose = 2 * prose > self.of_page(prose)
        has_article = (
            self.below(self.has(NodeFlag.ARTICLE | NodeFlag.CONTENT | NodeFlag.TITLE))
            > 0
        )
        may_wrap = ~self.has(NodeFlag.COMMENTS | NodeFlag.HIDDEN) & (
            num_titles == self.of_page(num_titles)
        )
        is_wrapper = (self.below(self.has(NodeFlag.MAIN)) > 0) | (
            has_most_prose & ((num_titles > 0) | (has_article & may_wrap))
        )
        is_wrapper |= (
            (num_titles > 0)
            & (self.below(self.has(NodeFlag.ARTICLE)) > 0)
            & (num_titles == self.of_page(num_titles))
        )
        is_headline = (
            in_article | self.has(NodeFlag.CONTENT) & (num_titles > 0)
        ) & ~self.has(NodeFlag.CLUTTER & ~NodeFlag.HEADER)
        return self.inside(self.has(NodeFlag.CLUTTER) & ~is_wrapper & ~is_headline)

    def prose(self) -> np.ndarray:
        """Return each node's prose character count, excluding descendants."""
        return (self.chars - self.link_chars - _SHORT_BLOCK).clip(0)


def node_features(trees: Trees) -> np.ndarray:
    """Build one feature row per node from its subtree's text density, its own and ancestor flags, depth and siblings."""
    is_text = trees.chars > 0
    parent = trees.parents
    root = trees.roots[trees.page]
    element = np.where(is_text, parent, trees.index)
    chars = trees.below(trees.chars)
    blocks = trees.below(is_text)
    subtree_size = trees.ends - trees.index
    link_density = trees.below(trees.link_chars) / np.maximum(chars, 1)
    in_boilerplate = trees.in_clutter()
    clean_chars = trees.below(trees.chars * ~in_boilerplate)
    prose = trees.below(trees.prose() * ~in_boilerplate)
    prose_ratio = prose / np.maximum(prose[root], 1)
    num_siblings = trees.of_children(chars > 0)[parent[element]]

    features = [
        is_text,
        chars,
        blocks,
        chars / subtree_size,
        link_density,
        prose_ratio,
        clean_chars / np.maximum(chars, 1),
    ]
    features += [
        trees.has(flag)[element]
        for flag in (
            NodeFlag.CLUTTER,
            NodeFlag.HEADING,
            NodeFlag.PARAGRAPH,
            NodeFlag.LIST_OR_TABLE,
        )
    ]
    features += [
        in_boilerplate,
        trees.depths,
        num_siblings,
        chars[parent[element]] / np.maximum(num_siblings, 1),
    ]
    features += [values[parent[element]] for values in (link_density, prose_ratio)]
    for is_candidate in _find_candidate_containers(
        trees, ~in_boilerplate & (clean_chars > 0), blocks, prose
    ):
        overlaps_candidate = trees.inside(is_candidate) | (
            trees.below(is_candidate) > 0
        )
        features.append(np.where(trees.of_page(is_candidate), overlaps_candidate, 0.5))
    return np.column_stack(features).astype(np.float32)


def select_content_nodes(trees: Trees, log_odds: np.ndarray) -> np.ndarray:
    """Select the most likely set of nodes that includes each node's parent and at least one child of each element.

    A bottom-up pass computes each subtree's best score assuming its root is selected. A top-down pass builds the mask.
    """
    gain = log_odds.copy()
    is_best_child = np.zeros(len(log_odds), bool)
    by_depth = np.argsort(trees.depths, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(trees.depths[by_depth])) + 1)
    best_child_gain = np.where(trees.chars > 0, 0.0, -np.inf)
    for level in reversed(levels):
        # A selected element must include its best child even if that child's gain is negative.
        gain[level] += np.minimum(best_child_gain[level], 0)
        if trees.depths[level[0]]:
            np.add.at(gain, trees.parents[level], gain[level].clip(0))
            np.maximum.at(best_child_gain, trees.parents[level], gain[level])
            best_children = level[gain[level] == best_child_gain[trees.parents[level]]]
            is_best_child[
                best_children[np.diff(trees.parents[best_children], prepend=-1) != 0]
            ] = True
    return ~trees.inside(~((gain > 0) | is_best_child))


def _find_candidate_containers(
    trees: Trees, is_clean: np.ndarray, blocks: np.ndarray, prose: np.ndarray
) -> list[np.ndarray]:
    """Return masks of candidate article containers, based on markup, prose length and prose near the title."""
    flag_masks = [
        trees.has(flag) & is_clean
        for flag in (NodeFlag.ARTICLE, NodeFlag.MAIN, NodeFlag.CONTENT, NodeFlag.TITLE)
    ]
    direct_prose = trees.of_children(prose * (blocks == 1)) * (blocks > 1)
    is_densest = (direct_prose > 0) & (direct_prose == trees.of_page(direct_prose))
    is_title = flag_masks[-1] & (
        2 * trees.below(trees.link_chars) < trees.below(trees.chars)
    )
    body_prose = trees.below(trees.prose() * is_clean * ~trees.inside(is_title))
    has_title_and_body = (trees.below(is_title) > 0) & (body_prose > 0)
    article_prose = (prose + 1) * flag_masks[0]
    is_longest_article = flag_masks[0] & (article_prose == trees.of_page(article_prose))
    return [
        *flag_masks,
        is_densest,
        has_title_and_body & (trees.below(has_title_and_body) == 1),
        is_longest_article,
    ]
