"""Generates candidate clusters from the signatures in each hash bucket, without materializing all pairs.

Clusters are returned as (`node`, `group`) rows. Any two nodes that share a bucket and pass the pair filter appear
together in at least one cluster. In a large bucket, all members that match the leader are clustered directly, and only
the rest need pairwise comparison. Any number of near-duplicates is therefore handled in linear time, and bucket sizes
are never capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pagetide.llm.tiling import (
    union_components,
    in_tiles,
    pairs,
    get_comparison_ranges,
    rebatch_by_tile,
)
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.sources import scratch

# Takes a signature matrix and two arrays of row indices, and returns the candidate pairs to verify.
PairFilter = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]

# Bucket size above which a leader is assigned, and number of signatures per block. Both affect performance only.
CROWDED_BUCKET = 32
BLOCK_SIGNATURES = 512
# Block size multiplier for merged buckets, which are few and large.
_POOLED_BLOCKS = 8


def generate_node_id() -> Column:
    """Return a unique `node` ID for each row. IDs are only stable once materialized.

    The hash is one-to-one on 64-bit integers. It scrambles the input order, in which chains would merge slowly.
    """
    return xxhash64(monotonically_increasing_id()).alias("node")


def find_candidate_clusters(
    members: DataFrame, pair_filter: PairFilter, overlapping: bool = False
) -> DataFrame:
    """Cluster rows with `bucket`, `members` (bucket size), `node` and `signature` (one-byte values) columns.

    Set `overlapping` if even loosely related rows share dozens of buckets. Buckets are then merged to avoid comparing
    the same rows again in each one.
    """
    is_large_bucket = (col("members") > CROWDED_BUCKET).alias("crowded")
    flagged_df = members.select(
        col("bucket").alias("group"), "node", "signature", is_large_bucket
    )
    metrics = count("*").alias("all"), count_if("crowded").alias("crowded")
    saved_df, counts = scratch.save_and_observe(flagged_df, *metrics)
    small_df = saved_df.filter(~col("crowded")).withColumn("settled", lit(False))
    if not counts["crowded"]:
        return (
            _filter_candidate_pairs(small_df, pair_filter)
            if counts["all"]
            else saved_df.select("node", "group")
        )
    large_df = scratch.save(
        _assign_bucket_leaders(saved_df.filter("crowded"), pair_filter)
    )
    if overlapping:
        large_df = _merge_buckets(large_df)
    matched_df = large_df.filter("settled").select("node", col("leader").alias("group"))
    return matched_df.union(
        _filter_candidate_pairs(
            union_by_name([small_df, large_df]),
            pair_filter,
            _POOLED_BLOCKS if overlapping else 1,
        )
    )


def passes_pair_filter(
    pair_filter: PairFilter, one: Column | str, other: Column | str
) -> Column:
    """Return a boolean column indicating whether two signatures pass the pair filter."""

    @arrow_udf("boolean")
    def apply_pair_filter(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        mask = np.zeros(len(left), bool)
        mask[
            pair_filter(
                _to_matrix(pa.concat_arrays([left, right])),
                indices,
                indices + len(indices),
            )[0]
        ] = True
        return pa.array(mask)

    return apply_pair_filter(one, other)


def _to_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )


def _assign_bucket_leaders(members: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Assign each bucket its most representative member as leader: the one in the most large buckets."""
    scored_df = members.withColumn(
        "standing", count("*").over(Window.partitionBy("node"))
    )
    leaders = Lookup.of(
        scored_df.groupBy("group").agg(
            F.max(struct("standing", "node", "signature")).alias("best")
        )
    )
    matches_leader = passes_pair_filter(
        pair_filter, "signature", "best.signature"
    ).alias("settled")
    joined_df = leaders.attach(members, "group")
    return joined_df.select(
        "group", "node", "signature", col("best.node").alias("leader"), matches_leader
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets that share a head leader into one group under it, where this reduces the number of pairs.

    Members that are `settled` in any of these buckets are assigned to the head and not compared with each other.
    """
    # A member appears in dozens of buckets with the same few leaders, so aggregate by leader before joining.
    edges_df = scratch.save(
        members.groupBy("leader", "node", "signature").agg(
            count_if("settled").alias("follows")
        )
    )
    heads = _find_head_leaders(edges_df.filter("follows > 0").drop("signature"))
    matches_leader = (F.max("follows") > 0).alias("settled")
    by_head_df = scratch.save(
        heads.attach(edges_df, "leader")
        .groupBy("head", "node", "signature")
        .agg(matches_leader)
    )
    row_count = count("*").cast("double")
    costs = (row_count * row_count).alias("pairs"), (
        row_count * count_if(~col("settled"))
    ).alias("meetings")
    bucket_costs_df = heads.attach(
        members.groupBy("leader", "group").agg(*costs), "leader"
    ).select("head", "pairs", "meetings")
    cost_deltas_df = bucket_costs_df.union(
        by_head_df.groupBy("head").agg(*costs).selectExpr("head", "-pairs", "-meetings")
    )
    savings_df = cost_deltas_df.groupBy("head").agg(
        least(F.sum("pairs"), F.sum("meetings")).alias("saved")
    )
    heads_to_merge = Lookup.of(savings_df.filter("saved > 0").select("head"))
    if not heads_to_merge.size_bytes:
        return members
    merged_df = heads_to_merge.restrict(by_head_df, "head").withColumns(
        {"group": col("head"), "leader": col("head")}
    )
    unmerged_leaders = Lookup.of(
        heads_to_merge.attach(heads.rows, "head", how="left_anti")
    )
    return scratch.save(
        union_by_name([unmerged_leaders.restrict(members, "leader"), merged_df])
    )


def _find_head_leaders(matched_df: DataFrame) -> Lookup:
    """Map each `leader` to its `head`: the most-matched leader it shares a matched member with, itself included."""
    scored_df = Lookup.of(
        matched_df.groupBy("leader").agg(F.sum("follows").alias("count"))
    ).attach(matched_df, "leader")
    candidates_df = scored_df.withColumn(
        "rival", F.max(struct("count", "leader")).over(Window.partitionBy("node"))
    )
    return Lookup.of(
        candidates_df.groupBy("leader").agg(F.max("rival")["leader"].alias("head"))
    )


def _filter_candidate_pairs(
    members: DataFrame, pair_filter: PairFilter, block_scale: int = 1
) -> DataFrame:
    def cluster_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            signatures = _to_matrix(batch["signature"])
            roots = np.arange(len(batch))
            for left, right in pairs(*get_comparison_ranges(batch)):
                disconnected = roots[left] != roots[right]
                union_components(
                    roots,
                    *pair_filter(signatures, left[disconnected], right[disconnected]),
                )
            clustered = pa.record_batch(
                {"node": batch["node"], "group": batch["node"].take(roots)}
            )
            yield clustered.filter(np.bincount(roots)[roots] > 1)

    block_fraction = lit(1 / (BLOCK_SIGNATURES * block_scale))
    tiles_df = in_tiles(
        members.select("group", "node", "signature", "settled"), block_fraction, "node"
    )
    return tiles_df.mapInArrow(cluster_tiles, "node long, group long")
