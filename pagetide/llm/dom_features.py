"""Vectorized DOM node feature extraction for batches of pages."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from pagetide.llm.dom import (
    CELL,
    CONTAINER,
    HEADING,
    INLINE,
    LIST,
    PARAGRAPH,
    TEXT,
    TITLE,
    Node,
)
from pagetide.llm.element_names import NameFeatures, ElementNames

# Thresholds on a name token's main-content rate: below the first suggests boilerplate, above the second content.
_SUSPECT_SHARE, _PROMISING_SHARE = 0.25, 0.75


class Forest:
    """The nodes of several pages in one table. `nodes` holds a column for every field of `Node`."""

    def __init__(self, pages: Sequence[Sequence[Node]]):
        sizes = np.array([len(page) for page in pages])
        self.roots = np.cumsum(sizes) - sizes
        self.root = np.repeat(self.roots, sizes)
        fields = np.fromiter(chain.from_iterable(chain.from_iterable(pages)), np.int64)
        self.nodes = Node(
            *np.ascontiguousarray(fields.reshape(-1, len(Node._fields)).T)
        )
        self.index = np.arange(len(self.root))
        self.parent = self.nodes.parent + self.root
        by_depth = np.argsort(self.nodes.depth, kind="stable")
        # Node indices grouped by depth, starting at depth 1.
        self.levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.nodes.depth[by_depth])) + 1
        )[1:]
        self.size = self.subtree_sum(np.ones(len(self.root)))

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by `mask`, falling back to the page root."""
        ancestors = self.index.copy()
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors

    def page_best(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of `values` within its page. Ties resolve to the first node."""
        return np.lexsort((-values, self.root))[self.root]

    def holds(self, ancestor: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return whether each `node` is the corresponding `ancestor` or one of its descendants."""
        return (ancestor <= node) & (node < ancestor + self.size[ancestor])


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def mask_layout_names(
    forest: Forest, name_matrix: np.ndarray, worst_token_ids: np.ndarray
) -> np.ndarray:
    """Return the nodes' `NameFeatures` with class and ID features reset where a layout token suggests boilerplate.

    Page builders give every block a generic name such as `widget`. If the elements with such a token together contain
    the title and most of the non-link text, the token is uninformative on that page. `worst_token_ids` holds the ID of
    each node's lowest-scoring token.
    """
    nodes = forest.nodes
    name_features = NameFeatures(*name_matrix.T)
    has_boilerplate_name = (
        np.minimum(name_features.class_least, name_features.id_least) < _SUSPECT_SHARE
    )
    ancestor_token_ids = worst_token_ids[forest.nearest(has_boilerplate_name)]
    _, group_ids = np.unique(
        forest.root * (worst_token_ids.max() + 1) + ancestor_token_ids,
        return_inverse=True,
    )
    prose_chars = (nodes.characters - nodes.link_characters) * (nodes.kind == TEXT)
    has_most_prose = (
        np.bincount(group_ids, prose_chars)[group_ids]
        > np.bincount(forest.root, prose_chars)[forest.root] / 2
    )
    is_layout = (
        has_boilerplate_name
        & has_most_prose
        & (np.bincount(group_ids, nodes.kind == TITLE)[group_ids] > 0)
    )
    masked = name_matrix.copy()
    masked[is_layout, 1:] = ElementNames().described({})[1:]
    return masked


def compute_node_features(forest: Forest, name_matrix: np.ndarray) -> np.ndarray:
    """Compute one feature row per node, given a row of `NameFeatures` for each.

    Text nodes and their inline spans inherit the tag and sibling features of the enclosing block.
    """
    nodes = forest.nodes
    root = forest.root
    name_features = NameFeatures(*name_matrix.T)
    is_inline = nodes.kind == INLINE
    element = forest.nearest(nodes.kind < TEXT)
    container = forest.nearest(nodes.kind <= CELL)
    parent = forest.parent[element]
    total_chars, link_chars, punct_chars = (
        np.where(is_inline, counts, forest.subtree_sum(counts * ~is_inline))
        for counts in (nodes.characters, nodes.link_characters, nodes.stops)
    )
    prose_chars = total_chars - link_chars
    text_counts = forest.subtree_sum(nodes.kind == TEXT)
    has_title = forest.subtree_sum(nodes.kind == TITLE) > 0
    has_landmark = forest.subtree_sum(nodes.landmark) > 0
    first_child_level = np.roll(nodes.level, -1) * (forest.size > 1)

    element_kinds = (CONTAINER, CELL, PARAGRAPH, TITLE, HEADING, LIST)
    tag_features = [
        nodes.kind == TEXT,
        is_inline,
        *(nodes.kind[element] == kind for kind in element_kinds),
    ]
    density_features = [
        total_chars,
        _safe_ratio(link_chars, total_chars),
        _safe_ratio(prose_chars, forest.size),
        _safe_ratio(punct_chars, total_chars),
        _safe_ratio(prose_chars, prose_chars[root]),
        has_title,
    ]
    sibling_features = [
        np.bincount(forest.parent, minlength=len(root))[parent],
        _safe_ratio(element - parent, forest.size[parent]),
        _safe_ratio(total_chars, total_chars[parent]),
        _safe_ratio(link_chars, total_chars)[parent],
        _safe_ratio(prose_chars, text_counts)[parent],
        _safe_ratio(link_chars, total_chars)[container],
        _safe_ratio(prose_chars, prose_chars[root])[container],
        text_counts[container],
        np.bincount(forest.parent, nodes.kind == CONTAINER, len(root))[
            forest.parent[container]
        ],
        has_title[container],
        first_child_level[container],
    ]
    has_boilerplate_name = (
        np.minimum.reduce(
            [name_features.markup, name_features.class_least, name_features.id_least]
        )
        < _SUSPECT_SHARE
    )
    has_content_name = ~has_boilerplate_name & (
        np.maximum.reduce(
            [name_features.markup, name_features.class_best, name_features.id_best]
        )
        > _PROMISING_SHARE
    )
    # A wrapper such as `with-sidebar` contains the article itself, so its name does not imply boilerplate inside.
    is_wrapper = (has_title | has_landmark & ~has_title[root]) & (
        prose_chars > prose_chars[root] / 2
    ) | (text_counts == text_counts[root])
    boilerplate_node = forest.nearest(has_boilerplate_name & ~is_wrapper)
    content_node = forest.nearest(has_content_name)
    core = _find_core_container(
        forest,
        container,
        shunned=boilerplate_node != root,
        in_content=content_node != root,
        has_title=has_title,
    )
    # Nodes inherit name and structure features from the nearest likely boilerplate ancestor, to classify a subtree as a unit.
    boilerplate_features = [
        *name_matrix.T,
        nodes.kind,
        first_child_level,
        _safe_ratio(link_chars, total_chars),
        _safe_ratio(prose_chars, text_counts),
        _safe_ratio(prose_chars, prose_chars[root]),
        prose_chars,
        forest.subtree_sum(nodes.kind == CONTAINER),
        has_title,
        boilerplate_node[forest.parent] != root,
    ]
    attribute_features = [
        has_content_name[element],
        has_boilerplate_name[element],
        has_boilerplate_name & is_inline,
        (boilerplate_node != root)
        & (nodes.kind[boilerplate_node] != HEADING)
        & (nodes.kind[boilerplate_node] != TITLE),
        has_content_name[container],
        name_features.markup[container],
        np.bincount(forest.parent, has_boilerplate_name, len(root))[container],
        np.sign(content_node - boilerplate_node),
        boilerplate_node != root,
        ~forest.holds(forest.nearest(has_boilerplate_name), core),
        forest.nearest(nodes.landmark > 0) != root,
        has_landmark[root],
        *(
            np.where(boilerplate_node != root, feature[boilerplate_node], -1)
            for feature in boilerplate_features
        ),
    ]
    position_features = _compute_position_features(
        forest, core, container, has_title, has_content_name
    )
    headline_features = _compute_headline_features(forest, core, prose_chars)
    return np.column_stack(
        [
            *tag_features,
            *density_features,
            *sibling_features,
            *attribute_features,
            *position_features,
            *headline_features,
        ]
    ).astype(np.float32)


def _compute_headline_features(
    forest: Forest, core: np.ndarray, prose_chars: np.ndarray
) -> list[np.ndarray]:
    """Compute features of the last title before the core's body text: its length and the content between the two.

    They are set on the title, its ancestors and its descendants. A title in a banner above the article belongs to the
    article, unless it is as short as a site name or another heading follows it before the body text.
    """
    nodes, index = forest.nodes, forest.index
    is_text = nodes.kind == TEXT
    in_heading = nodes.level[forest.parent] > 0
    body_start = forest.page_best(
        (is_text & ~in_heading & forest.holds(core, index)).astype(int)
    )
    title = forest.page_best(index * ((nodes.kind == TITLE) & (index < body_start)))
    overlaps_title = (title != forest.root) & (
        forest.holds(index, title) | forest.holds(title, index)
    )
    cum_headings = np.cumsum(nodes.level > 0)
    cum_link_chars = np.cumsum(nodes.link_characters * is_text)
    is_last_heading = cum_headings[body_start] == cum_headings[title]
    features = [
        prose_chars[title] * is_last_heading,
        is_last_heading,
        cum_link_chars[body_start] - cum_link_chars[title],
    ]
    return [np.where(overlaps_title, feature, -1) for feature in features]


def _find_core_container(
    forest: Forest,
    container: np.ndarray,
    shunned: np.ndarray,
    in_content: np.ndarray,
    has_title: np.ndarray,
) -> np.ndarray:
    """Return, for each node, its page's core: the container whose direct text scores highest, used as a reference point."""
    nodes = forest.nodes
    prose_chars = (nodes.characters - nodes.link_characters) * (nodes.kind == TEXT)
    scores = prose_chars * np.where(shunned, 0.001, 1) * np.where(in_content, 3, 1)
    scores *= np.where(forest.nearest(nodes.landmark > 0) != forest.root, 10, 1)
    has_direct_title = np.bincount(container, nodes.kind == TITLE, len(container)) > 0
    return forest.page_best(
        np.bincount(container, scores, len(container))
        * np.where(has_direct_title, 5, np.where(has_title, 2, 1))
    )


def _compute_position_features(
    forest: Forest,
    core: np.ndarray,
    container: np.ndarray,
    has_title: np.ndarray,
    has_content_name: np.ndarray,
) -> list[np.ndarray]:
    """Compute each node's depth and its position relative to the page's core container."""
    nodes = forest.nodes
    index = forest.index
    parent = forest.parent
    common_ancestor = forest.nearest(forest.holds(index, core))
    scopes = [
        forest.nearest(mask)[core]
        for mask in (has_title, nodes.landmark > 0, has_content_name)
    ]
    return [
        nodes.depth,
        _safe_ratio(index - forest.root, forest.size[forest.root]),
        forest.holds(core, index),
        forest.holds(index, core),
        index < core,
        container == core,
        parent[container] == parent[core],
        (nodes.style[container] == nodes.style[core]) & (nodes.style[core] > 0),
        has_title[core],
        has_title[forest.root],
        common_ancestor >= forest.nearest(has_title)[core],
        nodes.depth[core] - nodes.depth[common_ancestor],
        nodes.depth - nodes.depth[common_ancestor],
        *(forest.holds(scope, index) & (scope != forest.root) for scope in scopes),
    ]
