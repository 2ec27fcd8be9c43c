"""Session-level analytics: summaries, landing pages, the sign-up funnel and page transitions.

A crawler's session can hold a large share of all hits, so to avoid skew nothing here sorts or collects a whole session.
First and last hits are found with min and max, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from pagetide.functions.attribution import corrected_channel
from pagetide.functions.events import (
    FORM_START,
    hit_sort_key,
    has_event_name,
    is_page_view,
)
from pagetide.functions.times import seconds_between
from pagetide.functions.titles import stripped_title
from pagetide.operators import metrics
from pagetide.operators.joins import salted_join
from pagetide.operators.ordering import assign_range_blocks, with_next
from pagetide.operators.reports import deduplicate_hits, report
from pagetide.settings import Site


def _filter_session_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(col("session_id").isNotNull())


def session_attributes(hits: DataFrame, site: Site, *extra_aggs: Column) -> DataFrame:
    """Return one row per session with attributes that are unaffected by duplicate hits and need no deduplication.

    Device and corrected channel come from the first hit, and `user_id` is the first non-null value. `extra_aggs`
    adds aliased aggregates. Columns that the caller doesn't use are pruned and never computed.
    """
    view_sort_key = when(is_page_view(), hit_sort_key(stripped_title(site)))
    first_hit = F.min(hit_sort_key("device", corrected_channel(site)))
    return (
        _filter_session_hits(hits)
        .groupBy("session_id")
        .agg(
            F.min(when(col("user_id").isNotNull(), hit_sort_key("user_id")))[
                "user_id"
            ].alias("user_id"),
            F.min("event_ts").alias("started_ts"),
            F.max("event_ts").alias("ended_ts"),
            first_hit["device"].alias("device"),
            first_hit["channel"].alias("channel"),
            F.min(view_sort_key)["page_title"].alias("landing_page"),
            F.max(view_sort_key)["page_title"].alias("exit_page"),
            bool_or(has_event_name(*site.goals)).alias("converted"),
            *extra_aggs,
        )
    )


def session_summary(hits: DataFrame, site: Site) -> DataFrame:
    """Return each session's attributes with its page views, engagement seconds and conversions."""
    session_metrics = [
        metrics.page_views(),
        metrics.engagement_seconds(),
        metrics.conversions(site),
    ]
    totals = report(_filter_session_hits(hits), ["session_id"], session_metrics)
    return session_attributes(hits, site).drop("converted").join(totals, "session_id")


def landing_page_performance(hits: DataFrame, site: Site) -> DataFrame:
    """Compute bounce rate, conversion rate and views per session by landing page and corrected channel."""
    converted = col("conversions") > 0
    bounced = (
        (col("page_views") == 1)
        & (col("engagement_seconds") < site.engaged_seconds)
        & ~converted
    )
    return (
        session_summary(hits, site)
        .filter(col("page_views") > 0)
        .groupBy("landing_page", "channel")
        .agg(
            count("*").alias("sessions"),
            count_if(bounced).alias("bounced_sessions"),
            count_if(converted).alias("converting_sessions"),
            (count_if(bounced) / count("*")).alias("bounce_rate"),
            (count_if(converted) / count("*")).alias("conversion_rate"),
            avg("page_views").alias("views_per_session"),
        )
    )


def signup_funnel(hits: DataFrame, site: Site) -> DataFrame:
    """Count the sessions that view a page, then start the form, then submit it, by channel and device."""
    first_view = F.min(when(is_page_view(), hit_sort_key())).alias("first_view")
    last_start = F.max(when(has_event_name(FORM_START), hit_sort_key())).alias(
        "last_start"
    )
    last_submit = F.max(when(has_event_name(site.form_goal), hit_sort_key())).alias(
        "last_submit"
    )

    # A session completes the funnel if any form start falls between its first view and its last submission.
    boundary_hits = _filter_session_hits(hits).filter(
        is_page_view() | has_event_name(site.form_goal)
    )
    bounds = boundary_hits.groupBy("session_id").agg(first_view, last_submit)
    form_starts = (
        _filter_session_hits(hits)
        .filter(has_event_name(FORM_START))
        .select("session_id", "event_ts", "event_id")
        .distinct()
    )
    completed_sessions = (
        salted_join(
            form_starts,
            bounds.filter(col("first_view") < col("last_submit")),
            ["session_id"],
        )
        .filter(hit_sort_key().between(col("first_view"), col("last_submit")))
        .select("session_id", lit(True).alias("completed"))
        .distinct()
    )
    return (
        session_attributes(hits, site, first_view, last_start)
        .join(completed_sessions, "session_id", "left")
        .groupBy("channel", "device")
        .agg(
            count("*").alias("sessions"),
            count("first_view").alias("viewed"),
            count_if(col("last_start") > col("first_view")).alias("started"),
            count("completed").alias("submitted"),
        )
        .withColumn("completion_rate", try_divide("submitted", "started"))
    )


def view_transitions(views: DataFrame, site: Site) -> DataFrame:
    """Return one row per titled view in a session: its page, the next view's page, and the seconds between them."""
    titled_views = _filter_session_hits(views).filter(
        is_page_view() & col("page_title").isNotNull()
    )
    order_by = ["event_ts", "event_id"]
    view_blocks = assign_range_blocks(
        deduplicate_hits(titled_views, "session_id", "event_ts", stripped_title(site)),
        "session_id",
        order_by,
    )
    return with_next(
        view_blocks, "session_id", col("block"), order_by, "page_title", "event_ts"
    ).select(
        col("page_title").alias("from_page"),
        col("next.page_title").alias("to_page"),
        seconds_between(col("event_ts"), col("next.event_ts")).alias("seconds"),
    )


def page_transitions(hits: DataFrame, site: Site) -> DataFrame:
    """Compute the count, share and mean duration of transitions from each page. A null `to_page` is an exit."""
    transitions = (
        view_transitions(hits, site)
        .groupBy("from_page", "to_page")
        .agg(
            count("*").alias("moves"),
            (F.sum("seconds").cast("double") / count("*")).alias("mean_seconds"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    return transitions.select(
        "from_page", "to_page", "moves", share.alias("move_share"), "mean_seconds"
    )
