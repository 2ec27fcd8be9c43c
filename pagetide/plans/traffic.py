"""Queries for the page catalog and the daily traffic reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.campaigns import write_campaign_reports
from pagetide.operators import pages, reports, site_reports, traffic
from pagetide.operators.site_reports import SiteReports
from pagetide.settings import configured_sites
from pagetide.sources import scratch
from pagetide.sources.dataset import Dataset


def eligible_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's content pages that meet the view threshold for enrichment and reporting."""
    dataset = Dataset(spark, data_dir)
    return pages.eligible_pages(dataset.hits, dataset.site)


def html_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the HTML title from each page snapshot."""
    return pages.html_titles(Dataset(spark, data_dir).snapshots)


def page_schema_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the program, keywords and content type from each page snapshot."""
    dataset = Dataset(spark, data_dir)
    return pages.page_schema_metadata(dataset.snapshots, dataset.site)


def page_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible pages enriched with their HTML metadata, one row per title."""
    dataset = Dataset(spark, data_dir)
    return site_reports.site_catalog(dataset.hits, dataset.snapshots, dataset.site)


def page_catalog_via_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog using the target page's metadata for each redirected URL, as a live fetch would."""
    dataset = Dataset(spark, data_dir)
    return site_reports.site_catalog(
        dataset.hits, dataset.snapshots, replace(dataset.site, follow_redirects=True)
    )


def session_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions and views by page, day, source, medium, referrer and channel, using raw values."""
    return reports.session_source_report(Dataset(spark, data_dir).hits)


def page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views, users and engagement time for each catalogued page."""
    return SiteReports(Dataset(spark, data_dir).inputs).page_metrics()


def acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sessions, downloads and form submissions by catalogued page and corrected channel."""
    return SiteReports(Dataset(spark, data_dir).inputs).acquisition()


def all_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's long-format table, with one row per page, day, channel and measure."""
    return (
        SiteReports(Dataset(spark, data_dir).inputs)
        .sharing_work_by_channel()
        .all_traffic()
    )


def social_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sessions and views by catalogued page and social network."""
    return SiteReports(Dataset(spark, data_dir).inputs).social_traffic()


def geography_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily views by catalogued page, region and country, excluding regions below the view threshold."""
    return SiteReports(Dataset(spark, data_dir).inputs).geography_traffic()


def media_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily referral sessions from listed media outlets to each catalogued page."""
    return SiteReports(Dataset(spark, data_dir).inputs).media_referrals()


def page_measure_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the page list and acquisition report in long format, so that pages without traffic are included."""
    report_builder = SiteReports(Dataset(spark, data_dir).inputs)
    return traffic.page_measure_sheet(
        report_builder.catalog.rows, report_builder.acquisition()
    )


def multi_site_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition report for all configured sites."""
    return site_reports.multi_site_acquisition(
        Dataset(spark, data_dir).inputs, configured_sites(spark)
    )


def campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four traffic reports for each campaign's pages and return a summary by page."""
    dataset = Dataset(spark, data_dir)
    return write_campaign_reports(
        dataset.inputs,
        dataset.table("campaign_pages"),
        scratch.new_path(spark, "campaigns"),
    )
