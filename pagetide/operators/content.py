"""Performance reports for pages, programs and keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode_outer,
    lit,
    try_divide,
    unix_date,
    when,
)

from pagetide.functions import page_schema
from pagetide.functions.attribution import CONVERSION_SCOPE, REFERRAL, corrected_channel
from pagetide.functions.events import has_event_date, has_event_name, is_page_view
from pagetide.functions.times import week_start
from pagetide.functions.titles import is_content_page, stripped_title
from pagetide.functions.urls import page_url
from pagetide.operators import metrics, pages
from pagetide.operators.joins import Lookup, null_safe_join
from pagetide.operators.ordering import top_value_by, top_n_per_group
from pagetide.operators.reports import PAGE_DAY, deduplicate_hits, report
from pagetide.settings import Site
from pagetide.sources import scratch

WEEK_DAYS = 7
SPIKE_FACTOR = 3
SPIKE_MIN_VIEWS = 10
COVERAGE_MIN_VIEWS = 3


def _titled_views(hits: DataFrame) -> DataFrame:
    return hits.filter(
        is_page_view() & has_event_date() & col("page_title").isNotNull()
    )


def _daily_views(hits: DataFrame, site: Site) -> DataFrame:
    return report(
        _titled_views(hits),
        [stripped_title(site), "event_date"],
        [metrics.page_views()],
    )


def _rolling_views(start_offset: int, end_offset: int) -> Column:
    """Sum a page's daily views over a window from `start_offset` to `end_offset` days relative to the current row."""
    window = (
        Window.partitionBy("page_title")
        .orderBy(unix_date("event_date"))
        .rangeBetween(start_offset, end_offset)
    )
    return coalesce(F.sum("page_views").over(window), lit(0))


def _with_cumulative_views(views: DataFrame, order_col: str) -> DataFrame:
    """Add each page's cumulative views ordered by `order_col` (`so_far`) and its total views (`total`)."""
    window = Window.partitionBy("page_title")
    views_sum = F.sum("page_views")
    return views.withColumns(
        {
            "so_far": views_sum.over(window.orderBy(order_col)),
            "total": views_sum.over(window),
        }
    )


def _weighted_decile(decile: int, order_col: str) -> Column:
    """Return the smallest `order_col` value at which cumulative views reach the given decile.

    Use as an aggregate over the output of `_with_cumulative_views`.
    """
    return F.min(when(col("so_far") * 10 >= col("total") * decile, col(order_col)))


def engaged_views(hits: DataFrame, site: Site) -> DataFrame:
    """Return the count and rate of engaged views by page and day."""
    measures = [metrics.page_views(), metrics.engaged_views(site)]
    daily = report(
        hits.filter(is_page_view() & has_event_date()),
        [stripped_title(site), "event_date"],
        measures,
    )
    return daily.withColumn("engaged_rate", col("engaged_views") / col("page_views"))


def goal_conversions(hits: DataFrame, site: Site) -> DataFrame:
    """Count conversions and converting users by page, day, corrected channel and site goal."""
    goal = col("event_name").alias("goal")
    dimensions = [
        stripped_title(site),
        "event_date",
        corrected_channel(site, CONVERSION_SCOPE),
        goal,
    ]
    measures = [
        metrics.count("conversions"),
        metrics.distinct("converting_users", col("user_id")),
    ]
    return report(
        hits.filter(has_event_date() & has_event_name(*site.goals)),
        dimensions,
        measures,
    )


def time_on_page(hits: DataFrame, site: Site) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of seconds per view for each page.

    Percentiles are computed from a histogram, so individual views are never sorted or collected, regardless of volume.
    """
    timed_views = hits.filter(is_page_view() & (col("engagement_seconds") >= 0))
    histogram = report(
        timed_views,
        [stripped_title(site), "engagement_seconds"],
        [metrics.page_views()],
    )
    total_seconds = F.sum(col("engagement_seconds").cast("double") * col("page_views"))
    return (
        _with_cumulative_views(histogram, "engagement_seconds")
        .groupBy("page_title")
        .agg(
            F.sum("page_views").alias("timed_views"),
            (total_seconds / F.sum("page_views")).alias("mean_seconds"),
            _weighted_decile(5, "engagement_seconds").alias("median_seconds"),
            _weighted_decile(9, "engagement_seconds").alias("p90_seconds"),
        )
    )


def page_trends(hits: DataFrame, site: Site) -> DataFrame:
    """Return daily views per page with a running total, the mean of the preceding seven days and a spike flag."""
    views = col("page_views")
    prior_week_views = _rolling_views(-WEEK_DAYS, -1)
    return _daily_views(hits, site).withColumns(
        {
            "running_views": _rolling_views(Window.unboundedPreceding, 0),
            "prior_mean": prior_week_views / WEEK_DAYS,
            "is_spike": (views >= SPIKE_MIN_VIEWS)
            & (views * WEEK_DAYS >= prior_week_views * SPIKE_FACTOR),
        }
    )


def content_lifetime(hits: DataFrame, site: Site) -> DataFrame:
    """Return each page's first and peak dates, and the days it took to reach 50% and 90% of its views."""
    first_date = F.min("event_date")
    return (
        _with_cumulative_views(_daily_views(hits, site), "event_date")
        .groupBy("page_title")
        .agg(
            F.sum("page_views").alias("page_views"),
            first_date.alias("first_date"),
            top_value_by("event_date", "page_views").alias("peak_date"),
            F.max("page_views").alias("peak_views"),
            datediff(_weighted_decile(5, "event_date"), first_date).alias(
                "days_to_half"
            ),
            datediff(_weighted_decile(9, "event_date"), first_date).alias(
                "days_to_ninety"
            ),
        )
    )


def media_coverage_lift(hits: DataFrame, outlets: DataFrame, site: Site) -> DataFrame:
    """Compare each page's views in the week starting on its peak media referral day with the week before."""
    outlet_sources = Lookup.of(outlets.select("session_source").distinct())
    views = outlet_sources.flag(_titled_views(hits), "session_source", "listed")
    outlet = when(
        col("listed") & (col("session_medium") == REFERRAL), col("session_source")
    ).alias("outlet")
    daily = (
        report(
            views, [stripped_title(site), "event_date", outlet], [metrics.page_views()]
        )
        .groupBy(*PAGE_DAY)
        .agg(
            F.sum("page_views").alias("page_views"),
            F.sum(when(col("outlet").isNotNull(), col("page_views"))).alias(
                "media_views"
            ),
            top_value_by("outlet", "page_views").alias("top_source"),
        )
    )
    coverage_days = daily.select(
        "page_title",
        col("event_date").alias("coverage_date"),
        "media_views",
        "top_source",
        _rolling_views(-WEEK_DAYS, -1).alias("views_before"),
        _rolling_views(0, WEEK_DAYS - 1).alias("views_after"),
    ).filter(col("media_views") >= COVERAGE_MIN_VIEWS)
    peak_days = top_n_per_group(
        coverage_days, ["page_title"], [desc("media_views"), "coverage_date"], 1
    ).drop("position")
    return peak_days.withColumn("lift", try_divide("views_after", "views_before"))


def weekly_top_pages(hits: DataFrame, site: Site, count: int = 10) -> DataFrame:
    """Return the most viewed pages by week and corrected channel, with their rank in the previous week.

    The previous rank is reported even if it is outside the top `count`. To avoid ranking a full week, it is computed
    by counting the pages that ranked at or above the page that week.
    """
    group_keys = ["week_start", "channel"]
    page_keys = ["week_start", "channel", "page_title"]
    views = hits.filter(is_page_view() & has_event_date() & is_content_page(site))
    dimensions = [week_start(), corrected_channel(site), stripped_title(site)]
    weekly = scratch.save(report(views, dimensions, [metrics.page_views()]))
    top_pages = Lookup.of(
        top_n_per_group(weekly, group_keys, [desc("page_views"), "page_title"], count)
    )

    prior_week = weekly.withColumn("week_start", date_add("week_start", WEEK_DAYS))
    top_page_prior_views = Lookup.of(
        top_pages.select(*page_keys).attach(prior_week, *page_keys, match_nulls=True)
    )
    comparison_pages = prior_week.select(
        *group_keys,
        col("page_title").alias("rival"),
        col("page_views").alias("rival_views"),
    )
    tied_at_or_above = (col("rival_views") == col("page_views")) & (
        col("rival") <= col("page_title")
    )
    prior_ranks = (
        top_page_prior_views.attach(comparison_pages, *group_keys, match_nulls=True)
        .filter((col("rival_views") > col("page_views")) | tied_at_or_above)
        .groupBy(*page_keys)
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    ranked = null_safe_join(top_pages.rows, prior_ranks, page_keys, "left")
    return ranked.select(
        *group_keys, "position", "page_title", "page_views", "previous_position"
    )


def program_performance(hits: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Return weekly pages, views, users, downloads and engagement by the program and page type in each page's HTML."""
    page_metadata = Lookup.of(
        pages.page_schema_metadata(snapshots, site).select(
            "page_url", "program", "page_type"
        )
    )
    deduplicated_hits = deduplicate_hits(
        hits.filter(has_event_date()),
        page_url(),
        week_start(),
        "user_id",
        "event_name",
        "engagement_seconds",
    )
    measures = [
        metrics.distinct("pages", col("page_url")),
        metrics.page_views(),
        metrics.total_users(),
        metrics.downloads(site),
        metrics.engagement_seconds(),
    ]
    weekly = report(
        page_metadata.attach(deduplicated_hits, "page_url"),
        ["week_start", "program", "page_type"],
        measures,
    )
    return weekly.select("*", metrics.engagement_duration()).drop("engagement_seconds")


def keyword_performance(hits: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Count pages, views, users and conversions per keyword. A hit counts in full toward every keyword of its page."""
    keyword = explode_outer(page_schema.keywords(col("block"))).alias("keyword")
    page_keywords = Lookup.of(
        pages.with_schema_block(pages.fetched(snapshots), site)
        .select("page_url", keyword)
        .dropna()
    )
    page_user_metrics = report(
        hits, [page_url(), "user_id"], [metrics.page_views(), metrics.conversions(site)]
    )
    keyword_metrics = (
        page_keywords.attach(page_user_metrics, "page_url")
        .groupBy("keyword")
        .agg(
            F.sum("page_views").alias("page_views"),
            count_distinct("user_id").alias("total_users"),
            F.sum("conversions").alias("conversions"),
        )
    )
    return (
        page_keywords.rows.groupBy("keyword")
        .agg(F.count("*").alias("pages"))
        .join(keyword_metrics, "keyword", "left")
        .fillna(0)
    )
