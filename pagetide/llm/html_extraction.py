"""Main-text extraction from web pages, using gradient-boosted trees over DOM nodes and tree-structured decoding.

The model predicts the log odds that each node is or contains main text. Classifying nodes independently could keep a
paragraph but drop its enclosing element, so decoding finds the most likely labelling in which every kept node has a
kept parent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, desc, when
from pyspark.sql.pandas.types import from_arrow_type

from pagetide.llm.boosting import BoostedTrees, fit_trees
from pagetide.llm.documents import iter_texts
from pagetide.llm.dom import CELL, HEADING, TITLE, PageParser
from pagetide.llm.dom_features import Forest, compute_node_features, mask_layout_names
from pagetide.llm.element_names import ElementNames, TokenShares
from pagetide.llm.page_layouts import example_page
from pagetide.llm.sampling import bounded_sample
from pagetide.sources import scratch

BLOCK_SEPARATOR = "\n\n"
# Pages are batched for scoring until the batch reaches this many nodes.
_NODES_PER_FOREST = 8192
_SAMPLE_CHUNKS = 16
# Minimum number of pages that must use an element-name token for it to enter the vocabulary.
_MIN_PAGES_PER_TOKEN = 4
_VOTE_TYPE = pa.struct(
    {"token": pa.string(), "alone": pa.bool_(), "share": pa.float64()}
)


@dataclass(frozen=True)
class Extractor:
    """Extraction model: main-text shares of element-name tokens, and two tree ensembles with complementary errors.

    `trees` scores each node independently. `step_trees` scores it conditional on its parent containing main text, and
    is therefore trained only on nodes where boilerplate can begin.
    """

    token_shares: TokenShares
    trees: BoostedTrees
    step_trees: BoostedTrees

    def log_odds(self, pages: Sequence[PageParser], forest: Forest) -> np.ndarray:
        """Return the mean of each node's own log odds and the minimum conditional log odds on its root path."""
        features = _compute_features(pages, forest, self.token_shares)
        path_min = self.step_trees.log_odds(features)
        for level in forest.levels:
            path_min[level] = np.minimum(
                path_min[level], path_min[forest.parent[level]]
            )
        return (self.trees.log_odds(features) + path_min) / 2


def generate_example_pages(spark: SparkSession, count: int = 2400) -> DataFrame:
    """Generate synthetic training pages with `html` and main `text`, for use when hand-labelled pages are scarce."""

    @arrow_udf("array<string>")
    def generate_page(page_ids: pa.Array) -> pa.Array:
        return pa.array(
            [list(example_page(page_id)) for page_id in page_ids.to_pylist()],
            pa.list_(pa.string()),
        )

    pages = spark.range(count).select(generate_page("id").alias("page"))
    return scratch.save(pages.selectExpr("page[0] AS html", "page[1] AS text"))


def fit_extractor(
    labelled_df: DataFrame,
    max_nodes: int = 150_000,
    max_tokens: int = 5_000,
    trees: int = 90,
    depth: int = 6,
) -> Extractor:
    """Fit an extractor on pages with `html` and main `text`, whose blocks are joined by `BLOCK_SEPARATOR`.

    Tokens are counted over all pages, and the top `max_tokens` by page frequency are kept. The trees are fitted on at
    most `max_nodes` nodes, sampled by hash. A model fitted on no examples keeps all visible text.
    """
    labelled_df = labelled_df.select("html", "text")
    shares = _compute_token_shares(labelled_df, max_tokens)

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, forest, is_main in _iter_labelled_forests(batches):
            is_step = is_main[forest.parent] | (forest.index == forest.root)
            examples = np.column_stack(
                [is_main, is_step, _compute_features(pages, forest, shares)]
            )
            yield pa.record_batch(
                {"example": [example.tobytes() for example in examples]}
            )

    nodes, node_count = scratch.save_and_measure(
        labelled_df.mapInArrow(label_nodes, "example binary"), F.count("*")
    )
    if not node_count:
        return Extractor(shares, *[BoostedTrees(prior=0.0, trees=[])] * 2)
    examples = _collect_sample(bounded_sample(nodes, node_count, "example", max_nodes))
    labels = examples[:, 0]
    step_mask = examples[:, 1] > 0
    features = examples[:, 2:]
    fit = partial(fit_trees, trees=trees, depth=depth, rate=0.2, feature_share=0.35)
    return Extractor(
        shares, fit(features, labels), fit(features[step_mask], labels[step_mask])
    )


def main_text(html: Column | str, model: Extractor) -> Column:
    """Extract a page's main-text blocks in document order, joined by `BLOCK_SEPARATOR`.

    Character references are decoded, and whitespace within a block is collapsed to one space. Returns an empty string
    for null pages and pages without main text.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(_extract_texts(iter_texts(htmls), model), pa.string())

    return extract(html)


def extract_main_text(pages: DataFrame, model: Extractor) -> DataFrame:
    """Return `page_id`, `url` and `main_text` as `text` for every row, including duplicates. Requires no shuffle."""
    return pages.select("page_id", "url", main_text("html", model).alias("text"))


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the mask of nodes to keep, maximizing total log odds such that no kept node has a dropped parent.

    Subtrees with exactly zero gain are kept.
    """
    gains = log_odds.astype(float)
    for level in reversed(forest.levels):
        np.add.at(gains, forest.parent[level], np.maximum(gains[level], 0))
    keep_mask = gains >= 0
    for level in forest.levels:
        keep_mask[level] &= keep_mask[forest.parent[level]]
    return keep_mask


def _extract_texts(htmls: Iterable[str], model: Extractor) -> Iterator[str]:
    for pages, forest in _iter_forests(htmls):
        keep_mask = decode(forest, model.log_odds(pages, forest)).tolist()
        for page, root in zip(pages, forest.roots.tolist()):
            is_kept = keep_mask[root : root + len(page.nodes)].__getitem__
            blocks = (
                page.text_with(node, is_kept) for node in filter(is_kept, page.texts)
            )
            yield BLOCK_SEPARATOR.join(filter(None, blocks))


def _collect_sample(sample_df: DataFrame) -> np.ndarray:
    """Collect the examples into a matrix one partition at a time, since collecting holds several copies of the data."""
    partitioned_df = sample_df.repartition(_SAMPLE_CHUNKS)
    examples = sorted(row.example for row in partitioned_df.toLocalIterator())
    return np.frombuffer(b"".join(examples), np.float32).reshape(len(examples), -1)


def _compute_token_shares(labelled_df: DataFrame, max_tokens: int) -> TokenShares:
    """Compute each token's standalone and overall main-text share. If it rarely occurs alone, both are the latter."""

    def emit_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pages, forest, is_main in _iter_labelled_forests(batches):
            votes = [
                vote
                for page, root in zip(pages, forest.roots)
                for vote in _iter_token_votes(page, is_main[root:])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(votes, _VOTE_TYPE))

    standalone = when(col("alone"), col("share"))
    standalone_share = when(
        F.count(standalone) >= _MIN_PAGES_PER_TOKEN, avg(standalone)
    ).otherwise(avg("share"))
    votes = labelled_df.mapInArrow(emit_votes, from_arrow_type(_VOTE_TYPE))
    shares = array(F.round(standalone_share, 1), F.round(avg("share"), 1))
    tokens = votes.groupBy("token").agg(
        shares.alias("shares"), F.count("*").alias("votes")
    )
    top_tokens = (
        tokens.where(col("votes") >= _MIN_PAGES_PER_TOKEN)
        .orderBy(desc("votes"), "token")
        .limit(max_tokens)
    )
    return dict(top_tokens.select("token", "shares").collect())


def _iter_token_votes(
    page: PageParser, is_main: np.ndarray
) -> Iterator[tuple[str, bool, float]]:
    """Yield one vote per distinct token usage. Titles, headings and cells are skipped, as they are named by topic."""
    tokens = [ElementNames(*names).tokens() for names in page.names]
    labels = defaultdict(list)
    for node, label in zip(page.nodes, is_main):
        for usage in (
            tokens[node.names] if node.kind not in (TITLE, HEADING, CELL) else ()
        ):
            labels[usage].append(label)
    return (
        (*usage, sum(usage_labels) / len(usage_labels))
        for usage, usage_labels in labels.items()
    )


def _compute_features(
    pages: Sequence[PageParser], forest: Forest, shares: TokenShares
) -> np.ndarray:
    name_to_id = {}
    name_ids = [
        [name_to_id.setdefault(names, len(name_to_id)) for names in page.names]
        for page in pages
    ]
    page_offsets = np.repeat(
        np.cumsum([0, *map(len, name_ids[:-1])]), [len(page.nodes) for page in pages]
    )
    name_features = np.array(
        [ElementNames(*names).described(shares) for names in name_to_id]
    )
    _, worst_words = np.unique(
        [ElementNames(*names).worst_word(shares) for names in name_to_id],
        return_inverse=True,
    )
    node_name_ids = np.concatenate(name_ids)[page_offsets + forest.nodes.names]
    return compute_node_features(
        forest,
        mask_layout_names(
            forest, name_features[node_name_ids], worst_words[node_name_ids]
        ),
    )


def _iter_labelled_forests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[PageParser], Forest, np.ndarray]]:
    """Yield parsed pages, their forest, and a mask of the nodes that are or contain main text."""
    for batch in batches:
        main_texts = iter_texts(batch["text"])
        for pages, forest in _iter_forests(iter_texts(batch["html"])):
            is_main = np.concatenate(
                [
                    _label_main_leaves(page, text)
                    for page, text in zip(pages, main_texts)
                ]
            )
            yield pages, forest, forest.subtree_sum(is_main) > 0


def _label_main_leaves(page: PageParser, main_text: str) -> np.ndarray:
    blocks = set(main_text.split(BLOCK_SEPARATOR)) - {""}
    is_main = np.zeros(len(page.nodes), bool)
    inline_matches = {
        node for node, text in page.inline_texts.items() if text in main_text
    }
    is_main[
        [
            node
            for node in page.texts
            if page.text_with(node, inline_matches.__contains__) in blocks
        ]
    ] = True
    is_main[[node for node in inline_matches if is_main[page.nodes[node].parent]]] = (
        True
    )
    return is_main


def _iter_forests(htmls: Iterable[str]) -> Iterator[tuple[list[PageParser], Forest]]:
    pages, node_count = [], 0
    for html in htmls:
        pages.append(PageParser(html))
        node_count += len(pages[-1].nodes)
        if node_count >= _NODES_PER_FOREST:
            yield pages, Forest([page.nodes for page in pages])
            pages, node_count = [], 0
    if pages:
        yield pages, Forest([page.nodes for page in pages])
