"""All-pairs comparison within groups of any size, using tasks of bounded size.

Each group is split into blocks. A tile is a pair of blocks, `low` and `high`, which may be the same block. Row pairs
are never materialised as DataFrame rows. They are generated inside a task as array indices, one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from pagetide.operators.joins import Lookup

TILE_KEYS = ("group", "low", "high")
# Minimum rows per block when a group is split only to increase parallelism.
_MIN_BLOCK_SIZE = 128
_PAIRS_PER_CHUNK = 1 << 16


def in_tiles(members: DataFrame, share: Column, order: str) -> DataFrame:
    """Replicate rows so that each pair in a `group` is compared in exactly one tile, unless both rows are `settled`.

    `node` identifies a row, and `share` is the fraction of a block it occupies. Skewed groups are split further, into
    as many tiles as their proportional share of the partitions. Each partition holds complete tiles, sorted by `block`
    and then by `order`. `members` is scanned twice.
    """
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_settled = col("settled")
    n_outer = col("outer")
    n_inner = col("inner")
    block_counts = _compute_block_counts(members, least(share, lit(1)), num_partitions)
    counts_lookup = Lookup.of(block_counts.filter((n_outer != 1) | (n_inner != 0)))
    with_counts = (
        counts_lookup.attach(members, "group", how="left")
        .fillna({"outer": 1, "inner": 0})
        .filter(n_outer > 0)
    )

    node_hash = xxhash64("node")
    block = when(is_settled, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    other_blocks = explode(
        sequence(lit(0), when(is_settled, n_outer).otherwise(n_outer + n_inner) - 1)
    )
    replicated = with_counts.withColumn("block", block).withColumn(
        "other", other_blocks
    )
    tiled = replicated.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    # Assign a group's tiles to partitions round-robin; hash partitioning would put several in the same partition.
    partition_id = expr(
        f"int(pmod(hash(group) + low * (`outer` + `inner`) - low * (low + 1) div 2 + high, {num_partitions}))"
    )
    partitioned = tiled.repartitionById(num_partitions, partition_id).select(
        *members.columns, "block", "low", "high"
    )
    return partitioned.sortWithinPartitions(*TILE_KEYS, "block", order)


def _compute_block_counts(
    members: DataFrame, share: Column, num_partitions: int
) -> DataFrame:
    """Return each group's block counts for its unsettled (`outer`) and settled (`inner`) members."""
    side_filters = {"outer": ~col("settled"), "inner": col("settled")}
    group_sizes = members.groupBy("group").agg(
        count("*").alias("rows"),
        *(
            count_if(condition).alias(f"{side}_rows")
            for side, condition in side_filters.items()
        ),
        *(
            F.sum(when(condition, share)).alias(f"{side}_load")
            for side, condition in side_filters.items()
        ),
    )
    group_partitions = (
        num_partitions * col("rows") / group_sizes.agg(F.sum("rows")).scalar()
    )
    block_size = greatest(
        col("rows") / sqrt(2 * group_partitions), lit(_MIN_BLOCK_SIZE)
    )
    block_counts = (
        ceil(greatest(f"{side}_load", col(f"{side}_rows") / block_size)).alias(side)
        for side in side_filters
    )
    return group_sizes.select("group", *block_counts)


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no tile spans two batches."""
    pending = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending is None
            else pa.Table.from_batches([pending, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        last_tile_start = find_run_bounds(combined, TILE_KEYS)[-2]
        pending = combined.slice(last_tile_start)
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    if pending is not None:
        yield pending


def find_run_bounds(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal `columns`, followed by the end offset of the last run."""
    changes = np.any(
        [
            values[1:] != values[:-1]
            for values in (batch[name].to_numpy() for name in columns)
        ],
        axis=0,
    )
    return np.concatenate([[0], np.flatnonzero(changes) + 1, [len(batch)]])


def get_comparison_ranges(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the index range to compare each row with: the rest of its tile, or the later block of a two-block tile."""
    block_and_tile_bounds = find_run_bounds(
        batch, [*TILE_KEYS, "block"]
    ), find_run_bounds(batch, TILE_KEYS)
    block_ends, tile_ends = (
        np.repeat(bounds[1:], np.diff(bounds)) for bounds in block_and_tile_bounds
    )
    is_single_block = batch["low"].to_numpy() == batch["high"].to_numpy()
    return np.where(is_single_block, np.arange(len(batch)) + 1, block_ends), tile_ends


def pairs(
    starts: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs (i, j) with `starts[i] <= j < ends[i]`, in chunks."""
    pair_counts = ends - starts
    pair_offsets = np.cumsum(pair_counts) - pair_counts
    chunk_starts = np.flatnonzero(np.diff(pair_offsets // _PAIRS_PER_CHUNK, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(starts)]):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        yield left, starts[left] + np.arange(len(left)) + pair_offsets[
            start
        ] - pair_offsets[left]


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's components in place. `roots` maps each row to the lowest row index in its component."""
    while len(left):
        left, right = roots[left], roots[right]
        needs_merge = left != right
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
