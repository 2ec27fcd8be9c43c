"""Attributes conversions to the channels of a user's sessions.

Sessions and conversions can be heavily skewed towards one user. Neither attribution model joins the two pairwise,
and each user's history is sorted in blocks rather than in a single task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from pagetide.functions.attribution import UNASSIGNED
from pagetide.functions.events import has_event_name
from pagetide.functions.times import interval
from pagetide.operators import metrics
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.operators.markov_chains import compute_expected_visits
from pagetide.operators.ordering import (
    assign_range_blocks,
    with_next,
    with_position,
    with_running_totals,
)
from pagetide.operators.reports import report, sum_by
from pagetide.operators.sessions import session_attributes
from pagetide.settings import Site
from pagetide.sources import scratch

NO_TOUCH = "(none)"
LOOKBACK = timedelta(days=30)
# Block size for running totals over a user's numbered sessions.
SESSIONS_PER_BLOCK = 10_000

_CREDIT_COLUMNS = ("first_touch", "last_touch", "linear_credit")
# Shares are fixed-point so that a conversion's positive and negative deltas cancel exactly.
_SHARE_TYPE = "decimal(28,15)"


def _user_sessions(hits: DataFrame, site: Site) -> DataFrame:
    sessions = session_attributes(hits, site).filter(col("user_id").isNotNull())
    return sessions.select(
        "user_id", "started_ts", "session_id", "channel", "converted"
    )


def _number_touches(
    sessions: DataFrame, conversions: DataFrame, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return sessions numbered chronologically per user, and conversions with their `first` and `last` touch numbers.

    Both bounds of each lookback window are unioned into the user's timeline and numbered by a running session count.
    """
    window_start, session_start, window_end = range(3)
    timestamp, kind = col("at"), col("kind")
    events = [
        conversions.withColumns(
            {"at": col("event_ts") - interval(lookback), "kind": lit(window_start)}
        ),
        sessions.withColumnRenamed("started_ts", "at")
        .withColumn("kind", lit(session_start))
        .drop("converted"),
        conversions.withColumns({"at": col("event_ts"), "kind": lit(window_end)}),
    ]
    order_by = [timestamp, kind, "session_id"]
    totals = {"number": (kind == session_start).cast("long")}
    timeline = assign_range_blocks(union_by_name(events), "user_id", order_by)
    numbered = scratch.save(
        with_running_totals(timeline, "user_id", col("block"), order_by, totals)
    )
    touch_ranges = (
        numbered.filter(kind != session_start)
        .groupBy(*conversions.columns)
        .agg((F.min("number") + 1).alias("first"), F.max("number").alias("last"))
    )
    return (
        numbered.filter(kind == session_start).select("user_id", "number", "channel"),
        touch_ranges,
    )


def _credit_sessions(
    sessions: DataFrame, touch_ranges: DataFrame, goals: tuple[str, ...]
) -> DataFrame:
    """Compute first-touch, last-touch and linear credit per session and goal.

    Each conversion adds its per-touch share at its first touch and subtracts it after its last. A running sum over
    the user's sessions then gives the linear credit, using two rows per conversion instead of one per touch.
    """
    count = col("conversions")
    zero = lit(0).cast("long")
    share = (count / (col("last") - col("first") + 1)).cast(_SHARE_TYPE)

    def build_delta(number: Column, *amounts: Column) -> Column:
        return struct(
            number.alias("number"),
            *(amount.alias(name) for amount, name in zip(amounts, _CREDIT_COLUMNS)),
        )

    deltas = array(
        build_delta(col("first"), count, zero, share),
        build_delta(col("last"), zero, count, zero.cast(_SHARE_TYPE)),
        build_delta(col("last") + 1, zero, zero, -share),
    )
    session_deltas = (
        touch_ranges.select("user_id", "goal", inline(deltas))
        .groupBy("user_id", "number")
        .agg(
            *(
                F.sum(when(col("goal") == goal, col(credit))).alias(f"{credit}_{index}")
                for index, goal in enumerate(goals)
                for credit in _CREDIT_COLUMNS
            )
        )
    )
    joined = scratch.save(sessions.join(session_deltas, ["user_id", "number"], "left"))
    shares = {
        f"linear_credit_{index}": col(f"linear_credit_{index}")
        for index in range(len(goals))
    }
    credited = with_running_totals(
        joined, "user_id", floor(col("number") / SESSIONS_PER_BLOCK), ["number"], shares
    )
    goal_credits = (
        struct(
            lit(goal).alias("goal"),
            *(col(f"{credit}_{index}").alias(credit) for credit in _CREDIT_COLUMNS),
        )
        for index, goal in enumerate(goals)
    )
    return credited.select("channel", inline(array(*goal_credits))).filter(
        col("linear_credit") > 0
    )


def multi_touch_attribution(
    hits: DataFrame, site: Site, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each goal's conversions to channels using first-touch, last-touch and linear models.

    A conversion's touches are its user's sessions that started within `lookback` before it. Conversions with no
    touches are credited to the channel `(none)`, so each credit column sums to the goal's total conversions.
    """
    if not site.goals:
        raise ValueError(f"{site.host} has no goals to attribute.")
    dimensions = ["user_id", col("event_name").alias("goal"), "event_ts"]
    conversions = scratch.save(
        report(
            hits.filter(has_event_name(*site.goals)),
            dimensions,
            [metrics.count("conversions")],
        )
    )
    has_user_id = col("user_id").isNotNull()
    converters = Lookup.of(conversions.select("user_id").distinct())
    converter_sessions = converters.restrict(_user_sessions(hits, site), "user_id")
    sessions, touch_ranges = _number_touches(
        converter_sessions, conversions.filter(has_user_id), lookback
    )

    has_touches = col("first") <= col("last")
    unattributed = union_by_name(
        [conversions.filter(~has_user_id), touch_ranges.filter(~has_touches)]
    ).select(
        "goal",
        lit(NO_TOUCH).alias("channel"),
        *(col("conversions").alias(credit) for credit in _CREDIT_COLUMNS),
    )
    credited = union_by_name(
        [
            _credit_sessions(sessions, touch_ranges.filter(has_touches), site.goals),
            unattributed,
        ]
    )
    totals = sum_by(credited, ["goal", "channel"], *_CREDIT_COLUMNS).fillna(0)
    return totals.withColumn("linear_credit", col("linear_credit").cast("double"))


def _journey_steps(hits: DataFrame, site: Site) -> DataFrame:
    """Return each user's sessions through their first conversion, with the next channel in `to` (null at the end)."""
    block = col("block")
    order_by = ["started_ts", "session_id"]
    sessions = assign_range_blocks(
        _user_sessions(hits, site).fillna(UNASSIGNED, ["channel"]), "user_id", order_by
    )
    converted = col("converted").cast("long")
    running_counts = with_running_totals(
        sessions, "user_id", block, order_by, {"conversions_so_far": converted}
    )
    journeys = running_counts.filter(col("conversions_so_far") == converted)
    steps = with_next(journeys, "user_id", block, order_by, "channel")
    return steps.select(
        "user_id", "channel", col("next.channel").alias("to"), "converted"
    )


def _successes_lost_on_removal(
    channels: Lookup, steps: DataFrame, channel_count: int
) -> DataFrame:
    """Compute the conversions `lost` by removing each channel's `state`, i.e. those of all paths through it.

    This is the number of paths that reach the channel times the conversion probability from there. With empirical
    transition probabilities, expected visits equal observed visits, so the number of paths is the observed visits
    divided by the expected visits per path (the first visit plus any returns).
    """
    origins = channels.select("channel", "steps", origin="state")
    targets = channels.select("state", to="channel")
    transitions = targets.attach(
        origins.attach(steps.groupBy("channel", "to").count(), "channel"), "to"
    )
    probabilities = transitions.select(
        "origin", "state", (col("count") / col("steps")).alias("chance")
    )
    initial_visits = channels.rows.select(
        col("state").alias("origin"), "state", lit(1.0).alias("visits")
    )
    expected_visits = union_by_name(
        [initial_visits, compute_expected_visits(probabilities, channel_count)]
    )
    visits = channels.select("state", "steps", "successes").attach(
        expected_visits, "state"
    )

    is_diagonal = col("origin") == col("state")
    path_count = F.max(when(is_diagonal, col("steps"))) / F.sum(
        when(is_diagonal, col("visits"))
    )
    conversion_prob = F.sum(col("visits") * col("successes") / col("steps"))
    return (
        visits.groupBy("origin")
        .agg((path_count * conversion_prob).alias("lost"))
        .withColumnRenamed("origin", "state")
    )


def markov_channel_attribution(hits: DataFrame, site: Site) -> DataFrame:
    """Compute each channel's journey count, removal effect and attributed converting users.

    Channels are free text, so their cardinality is unbounded. The last two metrics are null if no user converted.
    """
    steps, conversion_count = scratch.save_and_measure(
        _journey_steps(hits, site), count_if("converted")
    )
    channel_stats = steps.groupBy("channel").agg(
        count_distinct("user_id").alias("journeys"),
        F.count("*").alias("steps"),
        count_if("converted").alias("successes"),
    )
    channel_stats, channel_count = scratch.save_and_measure(channel_stats, F.count("*"))
    channels = Lookup.of(
        with_position(channel_stats, "channel").withColumn("state", col("position") - 1)
    )
    losses, total_loss = scratch.save_and_measure(
        _successes_lost_on_removal(channels, steps, channel_count), F.sum("lost")
    )
    return channels.rows.join(losses, "state").select(
        "channel",
        "journeys",
        try_divide(least("lost", lit(conversion_count)), lit(conversion_count)).alias(
            "removal_effect"
        ),
        try_divide(col("lost") * conversion_count, lit(total_loss)).alias(
            "credited_users"
        ),
    )
