"""Removes near duplicates using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) pair of its signature. Two sets collide once per
shared posting list, and a pair becomes a candidate if it has enough collisions to be plausibly similar. Prefix
filtering and skip merging (Li, Lu and Lu, 2008) find the candidates without scanning most posting lists:

1. Sort each set's posting lists by ascending length. A candidate pair can miss only a few lists, so it must collide
   several times within the first few, the *prefix*. Lists for common passages sort last and are skipped.
2. Merge the short lists in each set's prefix. In the sorted result, another set has at least k collisions if and only
   if it appears again k - 1 entries later. The remaining collisions are counted only for those sets.
3. Never merge long lists, which appear in a prefix only for large clusters of similar texts. Instead, compare their
   members with the list's leader; members that match it need not be compared with each other. Lists from the same
   cluster are pooled, so the remaining members are compared once rather than once per list.

Candidates are verified against the full shingle sets, so there are no false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pagetide.llm.candidates import (
    find_candidate_clusters,
    generate_node_id,
    passes_pair_filter,
)
from pagetide.llm.confirmation import verify_links
from pagetide.llm.documents import document_key, keep_representatives, make_text_udf
from pagetide.llm.exact_links import JaccardVerifier
from pagetide.llm.minhash import hash_word_shingles
from pagetide.operators.components import find_connected_components
from pagetide.operators.joins import Lookup, BloomFilter, salted_join
from pagetide.sources import scratch

# Performance tuning only: the maximum length of a merged posting list, and the minimum collisions within the prefix.
SHORT_LIST = 32
PREFIX_COLLISIONS = 4
# Chunks are sized to fit in the CPU cache.
_SHINGLES_PER_CHUNK = 1024
_PAIRS_PER_CHUNK = 2048

_SKETCH_TYPE = pa.struct(
    {
        "set_hash": pa.binary(),
        "size": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "signature": pa.binary(),
    }
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and recall settings for near-duplicate detection.

    Attributes:
        threshold: Minimum Jaccard similarity for two texts to be linked.
        shingle_words: Number of words per shingle. Words are split on ASCII whitespace, with A-Z lowercased.
        coordinates: MinHash signature length. Longer signatures produce fewer false-positive candidates.
        miss_rate: Maximum false-negative rate for pairs at the threshold. It is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.shingle_words >= 1
            and 1 <= self.coordinates <= 1024
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], with at least one word and 1 to 1024 coordinates."
            )
        if not 1 <= self.needed <= self.coordinates:
            raise ValueError(
                f"{self.coordinates} coordinates can't be held to a miss rate of {self.miss_rate}."
            )

    @property
    def needed(self) -> int:
        """The match threshold: the highest collision count that can be required without exceeding `miss_rate`."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(
            cumulative_prob <= self.miss_rate
            for cumulative_prob in accumulate(binomial_pmf)
        )

    def shingles(self, text: str) -> np.ndarray:
        """Return distinct shingle hashes. Text shorter than a shingle yields one; text with no words yields none."""
        words = text.encode().lower().split()
        return (
            hash_word_shingles(words, self.shingle_words)
            if words
            else np.zeros(0, np.uint64)
        )


def mark_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig | None = None
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every row.

    Each connected component is identified by its smallest `doc_id`, and the row with that id is kept. Texts with no
    words are never linked, not even to each other. Duplicate rows get the same result.
    """
    root_id = col("root.doc_id")
    return _find_connected_components(docs, rule or NearDuplicateConfig()).select(
        "document.doc_id",
        col("size").alias("n_shingles"),
        root_id.alias("component_id"),
        root_id.eqNullSafe(col("document.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDuplicateConfig | None = None
) -> DataFrame:
    """Return the rows that `mark_near_duplicates` keeps, with all columns. Duplicate rows are returned only once."""
    linked = _find_connected_components(docs, rule or NearDuplicateConfig()).filter(
        col("linked") | (col("size") == 0)
    )
    return keep_representatives(
        docs, linked.select("document", expr("document = root AS representative"))
    )


def _find_connected_components(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Return each row's `document`, `size`, whether it is `linked` to another, and its component's minimum, `root`."""
    sketches = scratch.save(_compute_sketches(docs, rule))
    distinct_sets = scratch.save(
        sketches.filter(col("size") > 0)
        .groupBy("set_hash", "size")
        .agg(
            F.min(struct("document", "node")).alias("first"), count("*").alias("copies")
        )
        .select("set_hash", "size", "first.*", "copies")
    )
    # Sketch rows are wide, so keep the first per shingle set with a lookup rather than shuffling them.
    duplicates = Lookup.of(
        distinct_sets.filter(col("copies") > 1).select(
            "set_hash", col("node").alias("first")
        )
    )
    marked = duplicates.attach(sketches.filter(col("size") > 0), "set_hash", how="left")
    clusters = _build_candidate_clusters(
        marked.filter(coalesce("first", "node") == col("node")), rule
    )

    links = verify_links(
        clusters, distinct_sets, docs, JaccardVerifier(rule.shingles, rule.threshold)
    )
    roots = find_connected_components(links.select("document", "root")).toDF(
        "document", "root"
    )
    members = roots.union(roots.select("root", "root").distinct())
    joined = distinct_sets.join(members, "document", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    root_lookup = Lookup.of(
        joined.select("set_hash", coalesce("root", "document").alias("root"))
    )
    return root_lookup.attach(
        sketches.select("document", "size", "set_hash"), "set_hash", how="left"
    ).withColumns(
        {"linked": col("root").isNotNull(), "root": coalesce("root", "document")}
    )


def _compute_sketches(docs: DataFrame, rule: NearDuplicateConfig) -> DataFrame:
    """Compute each row's `keys` (one per coordinate-value pair) and `signature` (one byte per key).

    Each value is the full hash of the shingle that ranks first under a permutation, because the permuted minimum has
    too few bits to distinguish billions of texts. Random byte collisions can add candidates but never drop any.
    """
    seeds = (
        np.array(
            [xxh3_64_intdigest(b"%d" % index) for index in range(rule.coordinates)],
            np.uint64,
        )
        | 1
    )
    multipliers = seeds.astype(np.uint32)[:, None]
    offsets = (seeds >> 32).astype(np.uint32)[:, None]

    def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
        permuted = multipliers * (shingles >> 32).astype(np.uint32)
        permuted += offsets
        return shingles[permuted.argmin(axis=1)]

    def compute_sketch(text: str) -> tuple[bytes, int, np.ndarray, bytes]:
        shingles = rule.shingles(text)
        values = shingles[:0]
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            values = select_min_shingles(
                np.append(values, shingles[start : start + _SHINGLES_PER_CHUNK])
            )
        keys = values * seeds[: len(values)]
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            keys.view(np.int64),
            (keys >> 56).astype(np.uint8).tobytes(),
        )

    sketches = docs.select(
        document_key(),
        make_text_udf(compute_sketch, _SKETCH_TYPE)("text").alias("sketch"),
    )
    return sketches.select("document", "sketch.*", generate_node_id())


def _build_candidate_clusters(
    sketches: DataFrame, rule: NearDuplicateConfig
) -> DataFrame:
    """Build (`node`, `group`) clusters that cover every pair meeting the collision threshold."""
    min_collisions = rule.needed
    prefix_collisions = min(PREFIX_COLLISIONS, min_collisions)

    def filter_pairs(
        signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = _count_collisions(signatures, left, right) >= min_collisions
        return left[is_candidate], right[is_candidate]

    prefixes = scratch.save(
        _compute_prefixes(sketches, min_collisions, prefix_collisions).join(
            sketches.select("node", "signature"), "node"
        )
    )
    postings = prefixes.select("node", "signature", inline("prefix"))
    is_short = col("members") <= SHORT_LIST
    candidate_pairs = (
        _find_prefix_candidates(postings.filter(is_short), prefix_collisions)
        .join(prefixes.select("node", "signature"), "node")
        .join(prefixes.selectExpr("node AS group", "signature AS partner"), "group")
        .filter(passes_pair_filter(filter_pairs, "signature", "partner"))
    )
    endpoints = candidate_pairs.select(
        explode(array("node", "group")).alias("node"), "group"
    )
    return endpoints.union(
        find_candidate_clusters(
            postings.filter(~is_short), filter_pairs, overlapping=True
        )
    )


def _count_collisions(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching signature coordinates for each pair of row indices."""
    counts = np.empty(len(left), np.uint16)
    for start in range(0, len(left), _PAIRS_PER_CHUNK):
        chunk = slice(start, start + _PAIRS_PER_CHUNK)
        matches = signatures.take(left[chunk], axis=0) == signatures.take(
            right[chunk], axis=0
        )
        counts[chunk] = matches.view(np.uint8).sum(axis=1, dtype=np.uint16)
    return counts


def _compute_prefixes(
    sketches: DataFrame, min_collisions: int, prefix_collisions: int
) -> DataFrame:
    """Compute the `prefix` of each `node` that appears in at least `min_collisions` shared posting lists.

    The prefix is all of those lists except the `min_collisions - prefix_collisions` longest. Each list is represented
    by its `bucket` and `members` count. Singleton lists, the vast majority, are not shuffled again.
    """
    postings = sketches.select("node", explode("keys").alias("bucket"))
    lengths = scratch.save(
        postings.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    prefiltered = BloomFilter.of(lengths, "bucket").passing(postings, "bucket")
    shared_postings = salted_join(
        prefiltered, lengths, ["bucket"], counted_in="members"
    )
    lists_by_node = shared_postings.groupBy("node").agg(
        collect_list(struct("members", "bucket")).alias("lists")
    )
    prefix = F.slice(
        sort_array("lists"), 1, array_size("lists") - min_collisions + prefix_collisions
    )
    return lists_by_node.filter(array_size("lists") >= min_collisions).select(
        "node", prefix.alias("prefix")
    )


def _find_prefix_candidates(postings: DataFrame, min_collisions: int) -> DataFrame:
    """Pair each `node` with every smaller node (`group`) that shares at least `min_collisions` short prefix lists."""
    posting_lists = postings.groupBy("bucket").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    exploded = posting_lists.select(
        "nodes", posexplode("nodes").alias("place", "node")
    ).filter(col("place") > 0)
    smaller_nodes = collect_list(F.slice("nodes", 1, col("place")))
    merged = exploded.groupBy("node").agg(
        sort_array(flatten(smaller_nodes)).alias("merged")
    )
    candidates = F.filter(
        "merged",
        lambda node, index: get("merged", index + (min_collisions - 1)) == node,
    )
    return merged.select("node", explode(array_distinct(candidates)).alias("group"))
