"""Computes row numbers, lead values and running totals without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from pagetide.sources import scratch

# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
_ROW_NUMBER_BITS = 33


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort `df` and add a consecutive, 1-based global row number as `position`.

    Each partition's row numbers are offset by the sizes of the preceding partitions. Only these sizes are collected.
    """
    sorted_df = scratch.checkpoint(df.orderBy(*order_by))
    sizes = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    offset = from_json(lit(str(offsets)), "array<bigint>")[spark_partition_id()]
    return sorted_df.withColumn(
        "position", offset + monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their `position`. Spark applies the limit before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_value_by(value_col: str, weight_col: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by the smallest value."""
    candidate = struct((-col(weight_col)).alias("rank"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), candidate))["value"]


def assign_range_blocks(
    df: DataFrame, key: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize `df`, adding a `block` that is non-decreasing along `order_by` within each key.

    Range boundaries are sampled, so blocks are roughly equal in size even if rows are skewed by key or time.
    """
    return scratch.save(
        df.repartitionByRange(key, *order_by).withColumn("block", spark_partition_id())
    )


def with_running_totals(
    df: DataFrame,
    key: str,
    block: Column,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum of each of `totals` per non-null `key`, including the current row.

    `block` subdivides each key's rows and must be non-decreasing along `order_by`. Each block is summed independently
    and offset by the totals of the preceding blocks, so a hot key is spread over as many tasks as it has blocks.
    `df` is read twice.
    """
    blocked = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy(key, "_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in totals.items()))
        .select(
            key,
            "_block",
            struct(
                *(F.sum(name).over(preceding_blocks).alias(name) for name in totals)
            ),
        )
        .toDF(key, "_block", "_carried")
    )
    running_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: coalesce(F.sum(amount).over(running_window), lit(0))
        + coalesce(col("_carried")[name], lit(0))
        for name, amount in totals.items()
    }
    return (
        blocked.join(block_offsets, [key, "_block"])
        .withColumns(running_totals)
        .drop("_block", "_carried")
    )


def with_next(
    df: DataFrame, key: str, block: Column, order_by: Sequence[str], *fields: str
) -> DataFrame:
    """Add `next`, a struct of the `fields` of the following row with the same `key`; null on the key's last row.

    `block` subdivides each key's rows and must be non-decreasing along `order_by`. `lead` runs within each block
    first. Only each block's first and last rows are then shuffled to one task per key to resolve block boundaries.
    """
    fields_struct = struct(*fields)
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    with_lead = df.withColumn("_block", block).withColumns(
        {
            "next": lead(fields_struct).over(block_window),
            "_opens": row_number().over(block_window) == 1,
        }
    )
    is_block_end = col("next").isNull()
    block_ends = (
        with_lead.filter(is_block_end | col("_opens"))
        .withColumn(
            "_across",
            lead(fields_struct).over(Window.partitionBy(key).orderBy(*order_by)),
        )
        .filter(is_block_end)
        .select(*df.columns, col("_across").alias("next"))
    )
    return (
        with_lead.filter(~is_block_end)
        .select(*df.columns, "next")
        .unionByName(block_ends)
    )
