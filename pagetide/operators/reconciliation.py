"""Reconciles report totals: traffic reattributed by rules, excluded traffic and gaps in manually maintained lists."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from pagetide.functions import urls
from pagetide.functions.attribution import (
    EMAIL,
    UNPREFIXED_SCOPE,
    REFERRAL,
    SESSION_SCOPE,
    SOCIAL,
    corrected_channel,
    corrected_medium,
    corrected_source,
    is_assigned,
)
from pagetide.functions.events import has_event_date, has_event_name, is_page_view
from pagetide.functions.text import folded
from pagetide.functions.titles import has_valid_title, stripped_title
from pagetide.operators import metrics, pages, traffic
from pagetide.operators.joins import Lookup
from pagetide.operators.ordering import top_value_by
from pagetide.operators.reports import PAGE_DAY, report, session_source_report, sum_by
from pagetide.operators.site_reports import build_catalog
from pagetide.settings import DEFAULT_RULES, Site
from pagetide.sources import scratch


def attribution_shift(hits: DataFrame, site: Site) -> DataFrame:
    """Sum sessions and views for each pair of reported and corrected channel."""
    keys = [
        col(SESSION_SCOPE.channel).alias("reported_channel"),
        corrected_channel(site).alias("corrected_channel"),
    ]
    shifts = sum_by(session_source_report(hits), keys, "sessions", "page_views")
    reported_sessions = F.sum("sessions").over(Window.partitionBy("reported_channel"))
    return shifts.withColumn("session_share", try_divide("sessions", reported_sessions))


def rule_changes(hits: DataFrame, site: Site) -> DataFrame:
    """Sum traffic by reported and corrected origin, counting the sessions where site and default rules disagree."""
    origins = sum_by(
        session_source_report(hits),
        [*SESSION_SCOPE, "page_referrer"],
        "sessions",
        "page_views",
    )
    site_origin, default_origin = (
        struct(
            corrected_source(site_config),
            corrected_medium(site_config),
            corrected_channel(site_config),
        )
        for site_config in (site, replace(site, rules=DEFAULT_RULES))
    )
    changed_sessions = (
        when(col("own") != default_origin, col("sessions"))
        .otherwise(0)
        .alias("changed_sessions")
    )
    corrected = origins.withColumn("own", site_origin).select(
        "*", "own.*", changed_sessions
    )
    return sum_by(
        corrected,
        [*SESSION_SCOPE, *UNPREFIXED_SCOPE],
        "sessions",
        "page_views",
        "changed_sessions",
    )


def lost_conversions(hits: DataFrame, site: Site) -> DataFrame:
    """Sum daily conversions by channel and `fate`: `kept`, or dropped as `unassigned` or `no_session` (no join match)."""
    page_hits = hits.dropna(subset=PAGE_DAY).withColumn(
        "page_title", stripped_title(site)
    )
    conversions = traffic.conversion_partials(
        page_hits.filter(has_event_name(site.download_goal, site.form_goal)), site
    )
    session_keys = (
        page_hits.select(*PAGE_DAY, corrected_channel(site, SESSION_SCOPE))
        .distinct()
        .withColumn("visited", lit(True))
    )
    outcome = (
        when(~is_assigned(col("channel")), "unassigned")
        .when(col("visited"), "kept")
        .otherwise("no_session")
    )
    joined = conversions.join(session_keys, [*PAGE_DAY, "channel"], "left")
    return sum_by(
        joined,
        ["event_date", "channel", outcome.alias("fate")],
        "downloads",
        "form_submissions",
    )


def traffic_coverage(hits: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Sum daily views by `outcome`: `reported`, or the first matching reason for exclusion from the reports."""
    page_keys = ["page_title", "full_page_url"]
    views = scratch.save(
        report(
            hits.filter(is_page_view() & has_event_date()),
            ["event_date", *page_keys],
            [metrics.page_views()],
        )
    )
    seeds = pages.page_seeds(
        pages.filter_eligible(sum_by(views, page_keys, "page_views"), site), site
    )
    enriched = Lookup.of(pages.enrich_pages(seeds, snapshots, site))
    eligible = enriched.select("page_url", "fetched", page_title="raw_title")
    catalog = (
        build_catalog(seeds, snapshots, site)
        if site.follow_redirects
        else enriched.rows
    )
    catalog_titles = Lookup.of(catalog.select("page_title").distinct())

    flagged_views = catalog_titles.flag(
        views.select("*", urls.page_url()), "page_title", "catalogued"
    )
    flagged_views = eligible.attach(flagged_views, "page_title", "page_url", how="left")
    outcome = (
        when(col("catalogued"), "reported")
        .when(~urls.is_on_site(site), "other_site")
        .when(urls.is_people_page(site), "people")
        .when(~has_valid_title(site), "no_title")
        .when(col("fetched").isNull(), "few_views")
        .when(~col("fetched"), "fetch_failed")
        .otherwise("title_differs")
    )
    daily_views = sum_by(
        flagged_views, ["event_date", outcome.alias("outcome")], "page_views"
    )
    daily_total = F.sum("page_views").over(Window.partitionBy("event_date"))
    return daily_views.withColumn("view_share", col("page_views") / daily_total)


def title_mismatches(hits: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Find URLs whose tracked title differs from the snapshot's HTML title, leaving those views unmatched."""
    page_hits = hits.filter(is_page_view()).dropna(
        subset=["page_title", "full_page_url"]
    )
    views = report(page_hits, [urls.page_url(), "page_title"], [metrics.page_views()])
    snapshot_titles = pages.html_titles(pages.fetched(snapshots)).select(
        "page_url", col("title").alias("html_title")
    )
    is_mismatch = ~col("page_title").eqNullSafe(col("html_title"))
    return (
        Lookup.of(snapshot_titles)
        .attach(views, "page_url")
        .withColumn("other_title", when(is_mismatch, col("page_title")))
        .groupBy("page_url", "html_title")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.sum(when(is_mismatch, col("page_views"))).alias("mismatched_views"),
            top_value_by("other_title", "page_views").alias("top_other_title"),
        )
        .filter(col("mismatched_views") > 0)
    )


def referral_categories(hits: DataFrame, outlets: DataFrame, site: Site) -> DataFrame:
    """Sum daily views by referrer category: `none`, `own`, `social`, `email`, `media` (by type), `search` or `other`."""
    media_hosts = outlets.groupBy(folded(col("session_source")).alias("host")).agg(
        F.min(nullif(col("media_type"), lit(""))).alias("listed_type"),
        lit(True).alias("listed"),
    )
    dimensions = [
        "event_date",
        urls.bare_host(col("page_referrer")).alias("host"),
        corrected_medium(site),
    ]
    views = report(
        hits.filter(is_page_view() & has_event_date()),
        dimensions,
        [metrics.page_views()],
    )
    host, medium = col("host"), col("medium")
    category = (
        when(host.isNull() | (host == ""), "none")
        .when(host == site.host, "own")
        .when(medium.isin(SOCIAL, EMAIL), medium)
        .when(col("listed"), "media")
        .when(medium == "organic", "search")
        .otherwise("other")
    )
    categorized_views = (
        Lookup.of(media_hosts)
        .attach(views, "host", how="left")
        .withColumn("category", category)
    )
    media_type = when(col("category") == "media", col("listed_type")).alias(
        "media_type"
    )
    return sum_by(
        categorized_views, ["event_date", "category", media_type], "page_views"
    )


def unlisted_referrers(hits: DataFrame, outlets: DataFrame, site: Site) -> DataFrame:
    """Find referral sources missing from `outlets`. `nearly_listed` flags a match after trimming and case folding."""
    source = col("session_source")
    stays_referral = (col("session_medium") == REFERRAL) & (
        corrected_medium(site) == REFERRAL
    )
    referral_hits = hits.filter(
        has_event_date() & stays_referral & (source != site.host)
    )
    touches = report(
        referral_hits,
        [source, "session_id", stripped_title(site), "event_date"],
        [metrics.page_views()],
    )
    sources = touches.groupBy(source).agg(
        count_distinct("session_id").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        count_distinct("page_title").alias("pages"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    normalized_outlets = outlets.select(folded(source).alias("spelling")).distinct()
    return (
        sources.join(outlets, "session_source", "left_anti")
        .join(normalized_outlets, folded(source) == col("spelling"), "left")
        .select(*sources.columns, col("spelling").isNotNull().alias("nearly_listed"))
    )
