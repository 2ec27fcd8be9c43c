"""Daily page traffic reports: engagement, acquisition, social, geography and media referrals.

Each report is built in two steps. The first reads hits and is keyed by raw title; the second strips the title and
finalizes the report. The second step accepts any DataFrame with the expected schema, including exported reports.
Its `extra_keys` are additional grouping columns, such as a campaign, for which the report is computed separately.

Acquisition and social traffic aggregate by stripped title. The other reports strip the title last and don't
re-aggregate, so their thresholds apply per raw title and a stripped title can appear more than once per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bround, col, count, expr, lit

from pagetide.functions.attribution import (
    CONVERSION_SCOPE,
    REFERRAL,
    SESSION_SCOPE,
    SOCIAL,
    AttributionScope,
    corrected_channel,
    corrected_medium,
    corrected_source,
    is_assigned,
)
from pagetide.functions.events import has_event_date, is_page_view
from pagetide.functions.titles import page_day_key, stripped_title
from pagetide.functions.urls import secure_host
from pagetide.operators import metrics
from pagetide.operators.joins import Lookup, null_safe_join, union_by_name
from pagetide.operators.reports import (
    PAGE_DAY,
    SESSION_ORIGIN,
    deduplicate_hits,
    report,
    session_source_report,
    sum_by,
)
from pagetide.settings import Site

# Maps the acquisition report's measure columns to their dashboard display names.
MEASURE_TYPES = {
    "sessions": "Sessions",
    "downloads": "Downloads",
    "form_submissions": "Form Submissions",
}
OUTLET_COLUMNS = ("media", "media_type", "media_subtype")


def _with_site(df: DataFrame, site: Site) -> DataFrame:
    return df.withColumn("site", lit(site.host))


def _with_site_and_stripped_title(df: DataFrame, site: Site) -> DataFrame:
    return _with_site(df.withColumn("page_title", stripped_title(site)), site)


def correct_traffic(df: DataFrame, scope: AttributionScope, site: Site) -> DataFrame:
    """Strip the title and add the corrected `source`, `medium` and `channel` to hits or report rows."""
    return df.withColumns(
        {
            "page_title": stripped_title(site),
            "source": corrected_source(site, scope),
            "medium": corrected_medium(site, scope),
            "channel": corrected_channel(site, scope),
        }
    )


def engagement_report(hits: DataFrame) -> DataFrame:
    """Aggregate views, users and engagement seconds by raw title and day."""
    return report(
        hits,
        PAGE_DAY,
        [metrics.page_views(), metrics.total_users(), metrics.engagement_seconds()],
    )


def with_page_attributes(df: DataFrame, catalog: Lookup) -> DataFrame:
    """Left join the catalog's content type and icon on the raw title."""
    return catalog.select("page_title", "page_type", "icon").attach(
        df, "page_title", how="left"
    )


def page_metrics(engagement: DataFrame, site: Site) -> DataFrame:
    """Finalize an engagement report by stripping the title and converting total seconds to seconds per user."""
    final_columns = {
        "page_title": stripped_title(site),
        "engagement_seconds": metrics.engagement_duration(),
    }
    return engagement.withColumns(final_columns).withColumnRenamed(
        "engagement_seconds", "engagement_duration"
    )


def session_partials(hits: DataFrame, site: Site) -> DataFrame:
    """Return partial session counts to be summed by raw title, day and corrected channel.

    A session is counted once per distinct origin and referrer, consistent with exported session reports.
    """
    distinct_sessions = hits.select(*SESSION_ORIGIN, "session_id").distinct()
    session_count = col("session_id").isNotNull().cast("long")
    return distinct_sessions.select(
        *PAGE_DAY,
        corrected_channel(site, SESSION_SCOPE),
        session_count.alias("sessions"),
    )


def conversion_partials(hits: DataFrame, site: Site) -> DataFrame:
    """Count downloads and form submissions by raw title, day and corrected conversion-scope channel."""
    measures = [metrics.downloads(site), metrics.form_submissions(site)]
    return report(
        hits, [*PAGE_DAY, corrected_channel(site, CONVERSION_SCOPE)], measures
    )


def channel_partials(hits: DataFrame, site: Site) -> DataFrame:
    """Union session partials with conversion partials, if the site has goals. Missing measures are null."""
    if site.download_goal or site.form_goal:
        return union_by_name(
            [session_partials(hits, site), conversion_partials(hits, site)]
        )
    null_measure = lit(None).cast("long")
    return session_partials(hits, site).withColumns(
        {"downloads": null_measure, "form_submissions": null_measure}
    )


def channel_totals(
    partials: DataFrame, site: Site, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the measures present in `partials` by stripped title, day and channel."""
    measures = (name for name in MEASURE_TYPES if name in partials.columns)
    return sum_by(
        partials,
        [*extra_keys, stripped_title(site), "event_date", "channel"],
        *measures,
    )


def acquisition(
    partials: DataFrame, site: Site, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum sessions, downloads and form submissions by stripped title, day and channel.

    A single aggregation over the unioned partials replaces a left join: a channel without conversion partials
    has null conversions, and a channel without session partials is dropped along with its conversions.
    """
    return _with_site(
        channel_totals(partials, site, extra_keys).filter(col("sessions").isNotNull()),
        site,
    )


def unpivot_measures(wide_df: DataFrame) -> DataFrame:
    """Unpivot each acquisition row into three rows, one per measure, keeping nulls and zeros."""
    keys = [name for name in wide_df.columns if name not in MEASURE_TYPES]
    stack_args = ", ".join(
        f"'{display_name}', double({name})"
        for name, display_name in MEASURE_TYPES.items()
    )
    # Use `stack` because `unpivot` would make Spark lose the output partitioning.
    return wide_df.select(
        *keys,
        expr(
            f"stack({len(MEASURE_TYPES)}, {stack_args}) AS (measure_type, measure_count)"
        ),
    )


def active_measures(measures: DataFrame) -> DataFrame:
    """Filter to positive measures with an event date and an assigned channel, and round to one decimal."""
    active = measures.filter(
        has_event_date() & is_assigned(col("channel")) & (col("measure_count") > 0)
    )
    return active.withColumn("measure_count", bround("measure_count", 1))


def with_page_metrics(
    measures: DataFrame, daily_metrics: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join measures to daily metrics on page and day. Multiple matches produce multiple rows."""
    return measures.join(daily_metrics, [*extra_keys, *PAGE_DAY], "left")


def with_channel_count(df: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Add `channel_count`, the number of rows with the same page, day and measure."""
    return df.withColumn(
        "channel_count",
        count("*").over(Window.partitionBy(*extra_keys, *PAGE_DAY, "measure_type")),
    )


def allocated_views() -> Column:
    """Return a row's equal share of its page's daily views, rounded half to even to two decimals."""
    return bround(col("page_views") / col("channel_count"), 2)


def all_traffic(
    acquisition_df: DataFrame, daily_metrics: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the dashboard's long-format table, with one row per page, day, channel and measure.

    A page's daily views are allocated equally across the rows of each measure, so they are additive within one
    `measure_type` but must not be summed across types. Users and engagement are repeated, not allocated.
    """
    joined = with_page_metrics(
        active_measures(unpivot_measures(acquisition_df)), daily_metrics, extra_keys
    )
    with_counts = with_channel_count(joined, extra_keys)
    return with_counts.withColumns(
        {"page_views": allocated_views(), "uid": page_day_key()}
    ).drop("channel_count")


def page_list(catalog: DataFrame) -> DataFrame:
    """Return the distinct site and title pairs in a catalog."""
    return catalog.select("site", "page_title").distinct()


def page_measure_sheet(catalog: DataFrame, acquisition_df: DataFrame) -> DataFrame:
    """Union the page list with the acquisition report and unpivot, so pages without traffic are included."""
    return unpivot_measures(union_by_name([page_list(catalog), acquisition_df]))


def social_partials(hits: DataFrame, site: Site) -> DataFrame:
    """Return partial social session and view counts to be summed by raw title, day and corrected source."""
    social = session_source_report(hits.filter(corrected_medium(site) == SOCIAL))
    return social.select(*PAGE_DAY, corrected_source(site), "sessions", "page_views")


def social_traffic(
    partials: DataFrame, site: Site, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Sum sessions and views by stripped title, day and social source."""
    keys = [*extra_keys, stripped_title(site), "event_date", "source"]
    return _with_site(sum_by(partials, keys, "sessions", "page_views"), site)


def region_partials(hits: DataFrame) -> DataFrame:
    """Return partial view counts to be summed by raw title, day, region and country."""
    return deduplicate_hits(
        hits.filter(is_page_view()), *PAGE_DAY, "region", "country"
    ).withColumn("region_page_views", lit(1))


def region_report(partials: DataFrame, site: Site) -> DataFrame:
    """Sum views by raw title, day, region and country, keeping groups that meet the site's threshold."""
    views = sum_by(partials, [*PAGE_DAY, "region", "country"], "region_page_views")
    return views.filter(col("region_page_views") >= site.min_region_views)


def geography_traffic(by_region: DataFrame, site: Site) -> DataFrame:
    """Finalize a region report by stripping the title and adding the site."""
    return _with_site_and_stripped_title(by_region, site)


def referral_report(hits: DataFrame) -> DataFrame:
    """Count sessions whose reported medium is referral by raw title, day, source and referrer."""
    referral_hits = hits.filter(col("session_medium") == REFERRAL)
    return report(
        referral_hits,
        [*PAGE_DAY, "session_source", "page_referrer"],
        [metrics.sessions()],
    )


def without_self_referrals(referrals: DataFrame, site: Site) -> DataFrame:
    """Filter out self-referrals and rows with an unknown referrer."""
    return referrals.filter(secure_host(col("page_referrer")) != site.host)


def with_source_row_count(outlets: DataFrame) -> DataFrame:
    """Add `source_rows`, the outlet row count per source. A count above one multiplies the source's sessions."""
    counts = outlets.groupBy("session_source").agg(count("*").alias("source_rows"))
    return null_safe_join(outlets, counts, ["session_source"])


def outlet_lookup(outlets: DataFrame) -> Lookup:
    """Build a deduplicated outlet lookup, with each row's occurrence count in `listings`."""
    return Lookup.of(
        outlets.groupBy("session_source", *OUTLET_COLUMNS).agg(
            count("*").alias("listings")
        )
    )


def with_outlets(referrals: DataFrame, outlets: Lookup) -> DataFrame:
    """Inner join referrals to outlets on source. Sessions are multiplied by the outlet's number of listings."""
    joined = outlets.attach(referrals, "session_source", match_nulls=True)
    return joined.withColumn("sessions", col("sessions") * col("listings")).drop(
        "listings"
    )


def outlet_report(referrals: DataFrame, outlets: Lookup, site: Site) -> DataFrame:
    """Sum external referral sessions by raw title, day, source and outlet, keeping groups that meet the threshold."""
    outlet_referrals = with_outlets(without_self_referrals(referrals, site), outlets)
    totals = sum_by(
        outlet_referrals,
        [*PAGE_DAY, col("session_source").alias("source"), *OUTLET_COLUMNS],
        "sessions",
    )
    return totals.filter(col("sessions") >= site.min_referral_sessions)


def media_referrals(by_outlet: DataFrame, site: Site) -> DataFrame:
    """Finalize an outlet report by stripping the title and adding the site."""
    return _with_site_and_stripped_title(by_outlet, site)
