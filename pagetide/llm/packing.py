"""Packs sequences of similar length into batches, using length buckets that minimize padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from pagetide.operators.ordering import with_running_totals
from pagetide.sources import scratch


def pack_batches(
    docs: DataFrame,
    token_count: Column,
    max_length: int = 8192,
    buckets: int = 16,
    batch_tokens: int = 131_072,
    seed: int = 0,
) -> DataFrame:
    """Assign every token in `docs` to a batch of at most `batch_tokens` tokens, including padding.

    A document's length is `token_count` plus one end-of-text token, so a null or empty document has length 1.
    Documents longer than `max_length` are split into consecutive sequences, never truncated. Duplicate rows are packed
    once per occurrence. Batches are filled in a random order set by `seed`; all but the last in each bucket are full.

    Returns one row per sequence: `doc_id`, `start` (token offset in the document), `length`, `bucket`,
    `padded_length`, `batch_id` (contiguous from 0) and `slot` (row index in the batch).
    """
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "Packing needs at least one bucket, and a max_length between 1 and batch_tokens."
        )
    lengths = scratch.save(
        docs.select(
            "doc_id", (greatest(token_count.cast("long"), lit(0)) + 1).alias("total")
        )
    )
    starts = explode(sequence(lit(0), col("total") - 1, lit(max_length)))
    length = least(col("total") - col("start"), lit(max_length)).cast("int")
    sequences = lengths.withColumn("start", starts).select(
        "doc_id", "start", length.alias("length")
    )

    # The histogram covers all sequences and has at most `max_length` rows.
    histogram = dict(sequences.groupBy("length").count().collect()) or {max_length: 0}
    layout = _bucket_layout(
        histogram, find_optimal_boundaries(histogram, buckets), batch_tokens
    )
    bucketed = sequences.withColumn("layout", layout).select(
        *sequences.columns, "layout.*"
    )

    sort_key = xxhash64(lit(seed), *sequences.columns)
    block = pmod(sort_key, "blocks")
    numbered = with_running_totals(
        bucketed, "bucket", block, [sort_key, *sequences.columns], {"number": lit(1)}
    )
    return numbered.selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + (number - 1) div batch_rows AS batch_id",
        "int((number - 1) % batch_rows) AS slot",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending boundaries that minimize the cost of padding sequences to the next boundary.

    `histogram` maps each length to its sequence count. The dynamic program adds one bucket at a time. Tie-breaking
    depends only on the histogram, so the result is deterministic.
    """
    lengths = sorted(histogram)
    cum_counts = list(accumulate((histogram[length] for length in lengths), initial=0))
    costs = [0, *(length * count for length, count in zip(lengths, cum_counts[1:]))]
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        costs, splits = _solve_next_bucket(costs, lengths, cum_counts)
        backpointers.append(splits)
    ends = accumulate(
        reversed(backpointers), lambda end, splits: splits[end], initial=len(lengths)
    )
    return sorted({lengths[end - 1] for end in ends if end})


def _solve_next_bucket(
    prev_costs: Sequence[int], lengths: Sequence[int], cum_counts: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum padded token count and the last bucket's start index for each prefix of `lengths`.

    Uses the convex hull trick: the cost of a split is linear in the last bucket's length, and only lines on the lower
    hull can be optimal, so the step takes linear time in the number of lengths.
    """

    def cost(split: int, end: int) -> int:
        return prev_costs[split] + lengths[end - 1] * (
            cum_counts[end] - cum_counts[split]
        )

    def is_above_hull(left: int, middle: int, right: int) -> bool:
        rise = prev_costs[right] - prev_costs[left]
        run = cum_counts[right] - cum_counts[left]
        return (prev_costs[middle] - prev_costs[left]) * run >= rise * (
            cum_counts[middle] - cum_counts[left]
        )

    min_costs, splits, hull = [0], [0], deque([0])
    for end in range(1, len(lengths) + 1):
        while len(hull) > 1 and cost(hull[1], end) <= cost(hull[0], end):
            hull.popleft()
        min_costs.append(cost(hull[0], end))
        splits.append(hull[0])
        while len(hull) > 1 and is_above_hull(hull[-2], hull[-1], end):
            hull.pop()
        hull.append(end)
    return min_costs, splits


def _bucket_layout(
    histogram: Mapping[int, int], boundaries: Sequence[int], batch_tokens: int
) -> Column:
    """Map `length` to its bucket layout. Numbering n sequences in sqrt(n) blocks spreads a bucket across tasks."""
    cases, first_batch = [], 0
    for bucket, (lower_bound, upper_bound) in enumerate(pairwise([0, *boundaries])):
        num_sequences = sum(
            count
            for length, count in histogram.items()
            if lower_bound < length <= upper_bound
        )
        batch_rows = batch_tokens // upper_bound
        layout = struct(
            lit(bucket).alias("bucket"),
            lit(upper_bound).alias("padded_length"),
            lit(batch_rows).alias("batch_rows"),
            lit(first_batch).cast("long").alias("first_batch"),
            lit(isqrt(num_sequences) + 1).alias("blocks"),
        )
        cases.append(when(col("length") <= upper_bound, layout))
        first_batch += (num_sequences + batch_rows - 1) // batch_rows
    return coalesce(*cases)
