"""Audience reports: user counts, geography and retention.

Distinct user counts are not additive across days or locations, so each metric is computed at its own grain. Hits are
first reduced to one row per user and day or week, so per-user window partitions are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    first,
    grouping,
    inline,
    lead,
    least,
    lit,
    struct,
    trunc,
    when,
)

from pagetide.functions.attribution import corrected_channel
from pagetide.functions.events import has_event_date, is_page_view
from pagetide.functions.times import explode_periods, week_start, year_month
from pagetide.functions.titles import stripped_title
from pagetide.operators import metrics
from pagetide.operators.joins import union_by_name
from pagetide.operators.reports import PAGE_DAY, report, sum_by
from pagetide.settings import Site

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def _filter_known_users(hits: DataFrame) -> DataFrame:
    return hits.filter(has_event_date() & col("user_id").isNotNull())


def monthly_views(hits: DataFrame) -> DataFrame:
    """Return total page views by calendar month."""
    daily = report(
        hits.filter(has_event_date()), ["event_date"], [metrics.page_views()]
    )
    return sum_by(daily, [year_month()], "page_views")


def city_traffic(hits: DataFrame) -> DataFrame:
    """Aggregate views, users and engagement by country, region, city and uncorrected source."""
    report_metrics = [
        metrics.page_views(),
        metrics.total_users(),
        metrics.engagement_seconds(),
    ]
    return report(
        hits.filter(has_event_date()),
        ["country", "region", "city", "session_source"],
        report_metrics,
    )


def new_returning_users(hits: DataFrame, site: Site) -> DataFrame:
    """Count new and returning users per page and day. A user is new on the day they are first seen on any page."""
    user_hits = _filter_known_users(hits)
    first_seen = user_hits.groupBy("user_id").agg(
        F.min("event_date").alias("event_date"), lit(True).alias("is_new")
    )
    return (
        user_hits.select(stripped_title(site), "event_date", "user_id")
        .distinct()
        .join(first_seen, ["user_id", "event_date"], "left")
        .groupBy(*PAGE_DAY)
        .agg(
            count("is_new").alias("new_users"),
            count_if(col("is_new").isNull()).alias("returning_users"),
            count("*").alias("total_users"),
        )
    )


def sitewide_metrics(hits: DataFrame, site: Site) -> DataFrame:
    """Compute sitewide metrics by day, week and month. A user is new in the period in which they are first seen."""
    dated_hits = hits.filter(has_event_date())
    keys = ["period", "period_start"]

    def with_periods(daily: DataFrame) -> DataFrame:
        periods = explode_periods(
            day=col("event_date"), week=week_start(), month=trunc("event_date", "month")
        )
        return daily.select("*", periods)

    additive_metrics = [
        metrics.page_views(),
        metrics.engaged_views(site),
        metrics.engagement_seconds(),
        metrics.conversions(site),
    ]
    session_days = dated_hits.select("event_date", "session_id").distinct()
    is_first_day = col("event_date") == F.min("event_date").over(
        Window.partitionBy("user_id")
    )
    user_days = (
        _filter_known_users(hits)
        .select("event_date", "user_id")
        .distinct()
        .withColumn("is_new", is_first_day)
    )
    users = (
        with_periods(user_days)
        .groupBy(*keys, "user_id")
        .agg(count_if("is_new").alias("new_users"))
    )
    partial_metrics = union_by_name(
        [
            with_periods(report(dated_hits, ["event_date"], additive_metrics)).drop(
                "event_date"
            ),
            with_periods(session_days)
            .groupBy(*keys)
            .agg(count_distinct("session_id").alias("sessions")),
            users.select(*keys, "new_users", lit(1).alias("total_users")),
        ]
    )
    return (
        sum_by(partial_metrics, keys, *partial_metrics.drop(*keys).columns)
        .fillna(0)
        .select(
            *keys,
            "page_views",
            "engaged_views",
            "sessions",
            "total_users",
            "new_users",
            (col("total_users") - col("new_users")).alias("returning_users"),
            metrics.engagement_duration(),
            "conversions",
        )
    )


def geography_rollup(hits: DataFrame) -> DataFrame:
    """Roll up monthly views and users by region, country and world, with each row's share of its parent's views."""
    keys = ["month", "country", "region"]
    views = hits.filter(is_page_view() & has_event_date()).withColumn(
        "month", trunc("event_date", "month")
    )
    user_views = report(views, [*keys, "user_id"], [metrics.page_views()])
    level = (
        when(grouping("country") == 1, "world")
        .when(grouping("region") == 1, "country")
        .otherwise("region")
    )
    rollup = user_views.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        level.alias("geo_level"),
        F.sum("page_views").alias("page_views"),
        metrics.total_users().aggregate(),
    )
    parent_window = Window.partitionBy(
        "month", "geo_level", when(col("geo_level") == "region", col("country"))
    )
    share = (col("page_views") / F.sum("page_views").over(parent_window)).alias(
        "view_share"
    )
    return rollup.select(
        year_month("month"),
        "geo_level",
        "country",
        "region",
        "page_views",
        "total_users",
        share,
    )


def retention_cohorts(hits: DataFrame, site: Site) -> DataFrame:
    """Compute weekly retention for cohorts defined by users' first week and the corrected channel of their first hit."""
    first_hit = F.min(
        struct("event_date", "event_ts", "event_id", corrected_channel(site))
    )
    user_weeks = (
        _filter_known_users(hits)
        .groupBy("user_id", week_start())
        .agg(first_hit.alias("opening"))
        .withColumn("first", F.min("opening").over(Window.partitionBy("user_id")))
        .withColumns(
            {
                "cohort_week": week_start("first.event_date"),
                "first_channel": col("first.channel"),
            }
        )
    )
    cohort_keys = ["cohort_week", "first_channel"]
    weeks_later = (
        (datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    return (
        user_weeks.groupBy(*cohort_keys, weeks_later)
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            first("active_users").over(
                Window.partitionBy(*cohort_keys).orderBy("weeks_later")
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def rolling_active_users(hits: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users per country, for each day with a hit.

    A visit starts an active interval that ends when the window expires or the user visits again. A user's intervals
    never overlap, so a running sum of +1 at each start and -1 at each end gives the distinct user count without
    exploding each visit into 28 windows.
    """
    day = col("event_date")
    columns = {days: f"users_{days}d" for days in ACTIVE_WINDOW_DAYS}
    next_visit = lead(day).over(Window.partitionBy("country", "user_id").orderBy(day))
    intervals = (
        _filter_known_users(hits)
        .select("country", "user_id", day)
        .distinct()
        .select(
            "country",
            day,
            least(datediff(next_visit, day), lit(max(ACTIVE_WINDOW_DAYS))).alias(
                "pause"
            ),
        )
        .groupBy("country", day, "pause")
        .agg(count("*").alias("users"))
    )
    delta_structs = [
        struct(
            lit(days).alias("span"), boundary.alias("event_date"), delta.alias("change")
        )
        for days in ACTIVE_WINDOW_DAYS
        for boundary, delta in [
            (day, col("users")),
            (date_add(day, least("pause", lit(days))), -col("users")),
        ]
    ]
    daily_deltas = (
        intervals.select("country", inline(array(*delta_structs)))
        .groupBy("country", day)
        .agg(
            *(
                F.sum(when(col("span") == days, col("change"))).alias(name)
                for days, name in columns.items()
            )
        )
    )
    cumulative_window = Window.partitionBy("country").orderBy(day)
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in columns.values()}
        )
        .filter(col("users_1d") > 0)
        .withColumn("stickiness", col("users_1d") / col("users_28d"))
    )
