"""Individual load steps exposed as queries, for tracing the lineage of a dashboard metric.

Steps that don't depend on the catalog run over all titles, so they also show traffic that the reports exclude.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode, sequence

from pagetide.functions import attribution, html, page_schema, times, titles, urls
from pagetide.functions.attribution import CONVERSION_SCOPE, SESSION_SCOPE
from pagetide.jobs import load
from pagetide.operators import exports, metrics, pages, reports, star_schema, traffic
from pagetide.operators.joins import union_by_name
from pagetide.operators.ordering import with_position
from pagetide.operators.reports import PAGE_DAY
from pagetide.operators.site_reports import SiteReports
from pagetide.plans import loads
from pagetide.plans.loads import RUN_DATE
from pagetide.settings import Site
from pagetide.sources import csv_files, schemas, scratch
from pagetide.sources.dataset import Dataset
from pagetide.sources.partitioned import collect_distinct_days
from pagetide.sources.warehouse import read_facts

# Incremental load window


def agg_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the last complete load."""
    return star_schema.high_water_mark(
        Dataset(spark, data_dir).table(schemas.WATERMARK_FACT)
    )


def incremental_window(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per date in the next load window."""
    window_df = loads.load_window(spark, data_dir, run_date).filter(col("days") > 0)
    return window_df.select(
        explode(sequence("start_date", "end_date")).alias("event_date")
    )


def scan_date_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Read the hits in the next load window."""
    window = loads.load_window(spark, data_dir, run_date).first()
    return Dataset(spark, data_dir).hits.filter(
        times.DateRange(window.start_date or run_date, window.end_date).covers()
    )


# Page selection and enrichment


def filter_eligible_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw titles and URLs that pass the site's eligibility filters and view threshold."""
    dataset = Dataset(spark, data_dir)
    return pages.filter_eligible(pages.views_by_page(dataset.hits), dataset.site)


def project_page_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each viewed title and URL for the snapshot lookup."""
    dataset = Dataset(spark, data_dir)
    return pages.page_seeds(pages.views_by_page(dataset.hits), dataset.site)


def sort_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort viewed pages by title and URL, and add each row's position."""
    page_views_df = pages.views_by_page(Dataset(spark, data_dir).hits)
    return with_position(
        page_views_df, asc_nulls_last("page_title"), asc_nulls_last("full_page_url")
    )


def window_first_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most viewed URL for each stripped title."""
    return pages.most_viewed_per_title(
        project_page_seed(spark, data_dir).drop("raw_title")
    )


def strip_title_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw title to the stripped title used in reports."""
    dataset = Dataset(spark, data_dir)
    return dataset.hits.select(
        col("page_title").alias("raw_title"), titles.stripped_title(dataset.site)
    ).distinct()


def html_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's title before and after HTML entity decoding."""
    snapshots_df = pages.fetched(Dataset(spark, data_dir).snapshots)
    raw_titles_df = snapshots_df.select(
        "page_url", html.head_title(col("html")).alias("written_title")
    )
    return raw_titles_df.withColumn("title", html.decode_entities(col("written_title")))


def html_schema_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the schema script that holds each snapshot's metadata."""
    dataset = Dataset(spark, data_dir)
    return pages.with_schema_block(
        pages.fetched(dataset.snapshots), dataset.site
    ).select("page_url", "block")


def json_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the program from each snapshot's schema script."""
    return html_schema_block(spark, data_dir).select(
        "page_url", page_schema.program(col("block")).alias("program")
    )


def json_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the keyword string from each snapshot's schema script."""
    return html_schema_block(spark, data_dir).select(
        "page_url", page_schema.metadata(col("block")).alias("metadata")
    )


def classify_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct keyword string to its content type and icon."""
    content_type = page_schema.page_type(col("metadata"))
    keywords_df = json_keywords(spark, data_dir).select("metadata").distinct()
    return keywords_df.withColumns(
        {"page_type": content_type, "icon": page_schema.icon(content_type)}
    )


def join_page_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich eligible pages with snapshot metadata, before deduplication by title."""
    dataset = Dataset(spark, data_dir)
    return pages.enrich_pages(
        pages.eligible_pages(dataset.hits, dataset.site),
        dataset.snapshots,
        dataset.site,
    )


def agg_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct titles in the catalog."""
    return traffic.page_list(SiteReports(Dataset(spark, data_dir).inputs).catalog.rows)


# Attribution correction


def _origins(
    spark: SparkSession, data_dir: str, correction_fn: Callable[[Site], Column]
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return (
        dataset.hits.select(*SESSION_SCOPE, "page_referrer")
        .distinct()
        .select("*", correction_fn(dataset.site))
    )


def attribute_email_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported traffic origins whose corrected medium is email."""
    return _origins(spark, data_dir, attribution.corrected_medium).filter(
        col("medium") == "email"
    )


def attribute_social_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported traffic origins whose corrected medium is social."""
    return _origins(spark, data_dir, attribution.corrected_medium).filter(
        col("medium") == "social"
    )


def attribute_social_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported traffic origin with its corrected source."""
    return _origins(spark, data_dir, attribution.corrected_source)


def attribute_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported traffic origin with its corrected channel."""
    return _origins(spark, data_dir, attribution.corrected_channel)


def project_attribution_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both exported reports, aligning their attribution column names."""
    dataset = Dataset(spark, data_dir)
    return exports.union_scopes(
        {name: dataset.table(f"{name}_export") for name in exports.REPORT_SCOPES}
    )


# Engagement


def engagement_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, users, engagement seconds and seconds per user by raw title and day."""
    return traffic.engagement_report(Dataset(spark, data_dir).dated_hits).select(
        "*", metrics.engagement_duration()
    )


def format_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement seconds per user by raw title and day, as a number and formatted as `m:ss`."""
    formatted_duration = times.minutes_and_seconds(col("engagement_duration")).alias(
        "avg_engagement_duration"
    )
    return engagement_per_user(spark, data_dir).select(
        *PAGE_DAY, "engagement_duration", formatted_duration
    )


def join_page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement by raw title and day, with the content type for catalogued titles."""
    dataset = Dataset(spark, data_dir)
    return traffic.with_page_attributes(
        traffic.engagement_report(dataset.dated_hits),
        SiteReports(dataset.inputs).catalog,
    )


def page_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page and day with the single-column join key used by dashboards."""
    dataset = Dataset(spark, data_dir)
    page_days_df = dataset.dated_hits.select(
        titles.stripped_title(dataset.site), "event_date"
    ).distinct()
    return page_days_df.withColumn("uid", titles.page_day_key())


# Acquisition and the long-format table


def join_semi_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncorrected session report, filtered to catalogued titles."""
    dataset = Dataset(spark, data_dir)
    return reports.session_source_report(
        dataset.hits, titles=SiteReports(dataset.inputs).catalog
    )


def agg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncorrected conversion report."""
    dataset = Dataset(spark, data_dir)
    return reports.conversion_source_report(dataset.hits, dataset.site)


def agg_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions by stripped title, day and corrected channel."""
    dataset = Dataset(spark, data_dir)
    return traffic.channel_totals(
        traffic.session_partials(dataset.dated_hits, dataset.site), dataset.site
    )


def agg_channel_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downloads and form submissions by stripped title, day and corrected channel."""
    dataset = Dataset(spark, data_dir)
    return traffic.channel_totals(
        traffic.conversion_partials(dataset.dated_hits, dataset.site), dataset.site
    )


def join_sessions_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition report for all titles, including uncatalogued ones."""
    dataset = Dataset(spark, data_dir)
    return traffic.acquisition(
        traffic.channel_partials(dataset.dated_hits, dataset.site), dataset.site
    )


def union_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the catalogued titles with the acquisition report."""
    site_reports = SiteReports(Dataset(spark, data_dir).inputs)
    return union_by_name(
        [traffic.page_list(site_reports.catalog.rows), site_reports.acquisition()]
    )


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the acquisition report to one row per measure, keeping nulls and zeros."""
    return traffic.unpivot_measures(
        SiteReports(Dataset(spark, data_dir).inputs).acquisition()
    )


def filter_active_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the active measures shown on the dashboard: those with a positive value and an assigned channel."""
    return traffic.active_measures(unpivot_measures(spark, data_dir))


def join_page_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each active measure to its page-day's total views, users and engagement, before allocation."""
    site_reports = SiteReports(Dataset(spark, data_dir).inputs)
    measures_df = traffic.active_measures(
        traffic.unpivot_measures(site_reports.acquisition())
    )
    return traffic.with_page_metrics(measures_df, site_reports.page_metrics())


def window_channel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active measure with the number of rows that its page-day's views are allocated across."""
    channel_counts_df = traffic.with_channel_count(
        join_page_day_metrics(spark, data_dir)
    )
    return channel_counts_df.select(
        *PAGE_DAY, "channel", "measure_type", "page_views", "channel_count"
    )


def window_allocate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active measure with its page-day's views before and after allocation."""
    return window_channel_count(spark, data_dir).withColumn(
        "allocated_views", traffic.allocated_views()
    )


def clean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported reports' active measures, with fractional conversions rounded to one decimal place."""
    dataset = Dataset(spark, data_dir)
    sessions_df = exports.get_latest_rows(
        dataset.table("session_export"), SESSION_SCOPE
    )
    conversions_df = exports.get_latest_rows(
        dataset.table("conversion_export"), CONVERSION_SCOPE
    )
    acquisition_df = exports.exported_acquisition(
        sessions_df, conversions_df, dataset.site
    )
    return traffic.active_measures(traffic.unpivot_measures(acquisition_df))


# Social traffic, geography and media referrals


def filter_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the session report to social traffic, with corrected sources."""
    dataset = Dataset(spark, data_dir)
    return traffic.social_partials(dataset.hits, dataset.site)


def agg_social_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social report for all titles, including uncatalogued ones."""
    return traffic.social_traffic(
        filter_medium(spark, data_dir), Dataset(spark, data_dir).site
    )


def filter_region_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions that meet the view threshold, by raw title and day."""
    dataset = Dataset(spark, data_dir)
    return traffic.region_report(
        traffic.region_partials(dataset.dated_hits), dataset.site
    )


def referrer_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct referrer with the host used to detect self-referrals."""
    referrers_df = Dataset(spark, data_dir).hits.select("page_referrer").distinct()
    return referrers_df.withColumn("host", urls.secure_host(col("page_referrer")))


def filter_self_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referral sessions, excluding self-referrals."""
    dataset = Dataset(spark, data_dir)
    return traffic.without_self_referrals(
        traffic.referral_report(dataset.dated_hits), dataset.site
    )


def scan_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet lookup table used by the reports, with each row's occurrence count."""
    return traffic.outlet_lookup(Dataset(spark, data_dir).outlets).rows


def join_media_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join external referrals from listed sources to their outlets, before applying the session threshold."""
    outlet_lookup = traffic.outlet_lookup(Dataset(spark, data_dir).outlets)
    return traffic.with_outlets(filter_self_referrals(spark, data_dir), outlet_lookup)


def agg_referrals_having(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlets that meet the session threshold, by raw title and day."""
    dataset = Dataset(spark, data_dir)
    referrals_df = traffic.referral_report(dataset.dated_hits)
    return traffic.outlet_report(
        referrals_df, traffic.outlet_lookup(dataset.outlets), dataset.site
    )


# Star schema writes


def scan_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and titles that a load reads from the page dimension."""
    return star_schema.page_ids(
        Dataset(spark, data_dir).warehouse_copy("dim_pages").pages()
    ).rows


def join_anti_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalogued pages missing from the page dimension."""
    dataset = Dataset(spark, data_dir)
    return star_schema.find_new_pages(
        SiteReports(dataset.inputs).catalog.rows, dataset.pages, dataset.site
    )


def sink_new_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new pages to the page dimension and return the inserted rows."""
    return loads.append_new_pages(spark, data_dir).filter("is_new").drop("is_new")


def join_resolve_page_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return acquisition rows for pages already in the dimension, with their page IDs."""
    dataset = Dataset(spark, data_dir)
    return star_schema.page_ids(dataset.pages).attach(
        SiteReports(dataset.inputs).acquisition(), "page_title"
    )


def project_fact_tables(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the rows of all four fact tables for pages already in the dimension, without writing them."""
    dataset = Dataset(spark, data_dir)
    site = SiteReports(dataset.inputs).sharing_work()
    ids = star_schema.page_ids(dataset.pages)
    facts = {
        name: star_schema.fact_rows(name, build(site), ids, run_date)
        for name, build in load.FACT_REPORTS.items()
    }
    return star_schema.union_facts(facts)


def sink_append_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored facts to a new warehouse using the load's write logic, then read them back."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse_copy()
    load.write_facts(
        warehouse,
        dataset.facts,
        collect_distinct_days(star_schema.fact_measures(dataset.facts)),
    )
    return star_schema.union_facts(read_facts(warehouse))


def sink_export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored facts using the load's export logic, then read them back."""
    export_dir = scratch.new_path(spark, "export")
    csv_files.write_bundle(Dataset(spark, data_dir).facts, export_dir)
    return star_schema.union_facts(csv_files.read_bundle(spark, export_dir))
