"""Approximate metrics from mergeable, bounded-size sketches, where exact results would shuffle every user or URL."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
)

from pagetide.functions.attribution import corrected_channel
from pagetide.functions.events import has_event_date, is_page_view
from pagetide.functions.times import explode_periods, week_start
from pagetide.functions.titles import stripped_title
from pagetide.operators.ordering import with_position
from pagetide.operators.reports import PAGE_DAY, deduplicate_hits
from pagetide.settings import Site
from pagetide.sources import scratch

# 2^13 HyperLogLog registers: a standard error of 1.2% in at most 8 KB.
REACH_PRECISION = 13
# 2^18 theta sketch entries: an intersection's standard error stays below 0.2% of the union, in at most 4 MB.
OVERLAP_PRECISION = 18
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# Split global aggregations into this many groups so that no task has to merge a sketch from every partition.
SUMMARY_GROUPS = 256


def daily_reach_sketches(hits: DataFrame, site: Site) -> DataFrame:
    """Build one HyperLogLog sketch of `users` per page and day."""
    valid_hits = hits.dropna(subset=[*PAGE_DAY, "user_id"])
    user_sketch = hll_sketch_agg("user_id", REACH_PRECISION).alias("users")
    return valid_hits.groupBy(stripped_title(site), "event_date").agg(user_sketch)


def page_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each page's distinct users per week, per month and overall, using only the daily sketches."""
    periods = explode_periods(
        week=week_start(),
        month=trunc("event_date", "month"),
        all=lit(None).cast("date"),
    )
    return (
        daily_sketches.select("page_title", "users", periods)
        .groupBy("page_title", "period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"))
    )


def engagement_quantiles(hits: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 engagement seconds per view, by week, uncorrected channel and device."""
    timed_views = hits.filter(
        is_page_view() & has_event_date() & (col("engagement_seconds") >= 0)
    )
    quantiles = percentile_approx(
        "engagement_seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        deduplicate_hits(
            timed_views, week_start(), "session_channel", "device", "engagement_seconds"
        )
        .groupBy("week_start", "session_channel", "device")
        .agg(
            count("*").alias("timed_views"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def top_referrers(hits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every referrer with at least `min_share` of referred views, and none with less than half that share.

    Views are split into a fixed number of groups, each with its own frequent-items sketch, and the estimates are
    summed. With m counters, a referrer's error (including omission) is below 6 / m of the views. The sketches are
    sized to make that a quarter of `min_share`, and the cutoff is halfway between the two bounds.
    """
    num_counters = lit(math.ceil(24 / min_share))
    views = deduplicate_hits(
        hits.filter(is_page_view() & (col("page_referrer") != "")), "page_referrer"
    )
    group_estimates = views.groupBy(
        (spark_partition_id() % SUMMARY_GROUPS).alias("group")
    ).agg(
        call_function(
            "approx_top_k", col("page_referrer"), num_counters, num_counters
        ).alias("estimates"),
        count("*").alias("views"),
    )
    group_estimates, total_views = scratch.save_and_measure(
        group_estimates, F.sum("views")
    )
    return (
        group_estimates.select(inline("estimates").alias("page_referrer", "estimate"))
        .groupBy("page_referrer")
        .agg(
            F.sum("estimate").alias("approx_views"),
            lit(total_views).cast("long").alias("total_views"),
        )
        .filter(col("approx_views") >= 0.75 * min_share * total_views)
    )


def channel_overlap(hits: DataFrame, site: Site) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of corrected channels.

    User IDs are never shuffled: each channel's audience is one theta sketch, and only the sketches are combined.
    """
    by_channel = hits.filter(col("user_id").isNotNull()).groupBy(
        corrected_channel(site)
    )
    channel_sketches = scratch.save(
        by_channel.agg(theta_sketch_agg("user_id", OVERLAP_PRECISION).alias("users"))
    )
    indexed_sketches = scratch.save(with_position(channel_sketches.dropna(), "channel"))
    left = indexed_sketches.toDF("channel_a", "users_a", "position")
    right = indexed_sketches.filter("position > 1").select(
        col("channel").alias("channel_b"),
        col("users").alias("users_b"),
        explode(sequence(lit(1), col("position") - 1)).alias("position"),
    )
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", OVERLAP_PRECISION)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return left.join(right, "position").select(
        "channel_a",
        "channel_b",
        union_size.alias("approx_union"),
        least(intersection_size, union_size).alias("approx_shared"),
    )
