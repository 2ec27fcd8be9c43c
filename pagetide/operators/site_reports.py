"""Traffic reports for a site's catalogued pages and for campaign pages."""

from __future__ import annotations

from copy import copy
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pagetide.functions.events import has_event_date
from pagetide.functions.times import DateRange, minutes_and_seconds
from pagetide.operators import pages, traffic
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.operators.reports import PAGE_DAY, sum_by
from pagetide.operators.site_graph import with_final_urls
from pagetide.operators.tallies import PartialAggregates
from pagetide.session import run_concurrently
from pagetide.settings import Site
from pagetide.sources.dataset import Inputs

_PAGE_METRIC_COLUMNS = (
    "total_users",
    "engagement_duration",
    "avg_engagement_duration",
    "page_type",
    "icon",
)


def build_catalog(seeds: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Build a catalog of the seed pages from their snapshots, resolving redirects if `site.follow_redirects` is set."""
    return pages.page_catalog(
        with_final_urls(seeds, snapshots) if site.follow_redirects else seeds,
        snapshots,
        site,
    )


def site_catalog(hits: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Build the catalog of the eligible pages in `hits`, with one row per title."""
    return build_catalog(pages.eligible_pages(hits, site), snapshots, site)


class SiteReports:
    """Builds a site's page catalog once and generates each report for those pages on demand.

    The view threshold applies to the whole `dates` range, so two short ranges may not report the same pages
    as one long range. Hits are joined to the catalog on the exact raw title only.
    """

    def __init__(self, inputs: Inputs, dates: DateRange | None = None):
        hits = inputs.hits.filter(has_event_date() if dates is None else dates.covers())
        self._outlets = inputs.outlets
        self.site = inputs.site
        self.catalog = Lookup.of(site_catalog(hits, inputs.snapshots, self.site))
        self._tallies = PartialAggregates(hits, self.site, self.catalog)

    def _from(self, aggregates: PartialAggregates) -> SiteReports:
        clone = copy(self)
        clone._tallies = aggregates
        return clone

    def on_days(self, days: list[date]) -> SiteReports:
        """Return a copy filtered to `days` that keeps the catalog of the full date range."""
        hits = self._tallies.hits.filter(col("event_date").isin(days))
        return self._from(PartialAggregates(hits, self.site, self.catalog))

    def sharing_work(self) -> SiteReports:
        """Return a copy whose aggregates are eagerly materialized once and reused by all reports."""
        return self._from(self._tallies.shared())

    def sharing_work_by_channel(self) -> SiteReports:
        """Like `sharing_work`, but only for the two reports that `all_traffic` depends on."""
        return self._from(self._tallies.shared_by_channel())

    def page_metrics(self) -> DataFrame:
        """Return daily views, users and engagement time for each page, with its content type."""
        enriched_engagement = traffic.with_page_attributes(
            self._tallies.engagement(), self.catalog
        )
        return (
            traffic.page_metrics(enriched_engagement, self.site)
            .withColumn(
                "avg_engagement_duration",
                minutes_and_seconds(col("engagement_duration")),
            )
            .select(*PAGE_DAY, "page_views", *_PAGE_METRIC_COLUMNS)
        )

    def acquisition(self) -> DataFrame:
        """Return daily sessions, downloads and form submissions by page and corrected channel."""
        return traffic.acquisition(self._tallies.channels(), self.site)

    def all_traffic(self) -> DataFrame:
        """Return one row per page, day, channel and measure, with the page's views allocated across its channels."""
        acquisition = traffic.acquisition(
            self._tallies.channels_by_page_day(), self.site
        )
        return traffic.all_traffic(acquisition, self.page_metrics()).select(
            "site",
            *PAGE_DAY,
            "channel",
            "measure_type",
            "measure_count",
            "uid",
            *_PAGE_METRIC_COLUMNS,
            "page_views",
        )

    def social_traffic(self) -> DataFrame:
        """Return daily sessions and views by page and social source."""
        return traffic.social_traffic(self._tallies.social(), self.site)

    def geography_traffic(self) -> DataFrame:
        """Return daily views by page, region and country."""
        return traffic.geography_traffic(
            traffic.region_report(self._tallies.regions(), self.site), self.site
        )

    def media_referrals(self) -> DataFrame:
        """Return daily referral sessions for each page from the listed media outlets."""
        by_outlet = traffic.outlet_report(
            self._tallies.referrals(), traffic.outlet_lookup(self._outlets), self.site
        )
        return traffic.media_referrals(by_outlet, self.site)


def multi_site_acquisition(inputs: Inputs, sites: tuple[Site, ...]) -> DataFrame:
    """Union the acquisition reports of several sites. Each has its own catalog, so no site affects another."""
    reports = run_concurrently(
        inputs.hits.sparkSession,
        lambda site: SiteReports(replace(inputs, site=site)),
        sites,
    )
    acquisition = union_by_name(
        site_reports.acquisition() for site_reports in reports.values()
    )
    return acquisition.select("site", *PAGE_DAY, "channel", *traffic.MEASURE_TYPES)


def campaign_titles(campaign_pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the distinct HTML titles of each campaign's URLs."""
    campaign_lookup = Lookup.of(campaign_pages.distinct())
    titles = pages.html_titles(
        campaign_lookup.thin_out(snapshots, "page_url")
    ).withColumnRenamed("title", "page_title")
    return (
        campaign_lookup.rows.join(titles, "page_url")
        .select("campaign", "page_title")
        .dropna()
        .distinct()
    )


def campaign_reports(inputs: Inputs, campaign_pages: DataFrame) -> dict[str, DataFrame]:
    """Build the four dashboard reports for each campaign's titles, keyed by report name, with a `campaign` column.

    Hits are aggregated by title before the join to campaigns, so a page in many campaigns is still read only once.
    """
    site, group_cols = inputs.site, ["campaign"]
    title_lookup = Lookup.of(campaign_titles(campaign_pages, inputs.snapshots))
    aggregates = PartialAggregates(
        inputs.hits.filter(has_event_date()), site, title_lookup
    ).shared()

    def join_campaigns(df: DataFrame) -> DataFrame:
        return title_lookup.attach(df, "page_title")

    engagement = aggregates.engagement()
    channels = sum_by(
        aggregates.channels(), [*PAGE_DAY, "channel"], *traffic.MEASURE_TYPES
    )
    social_sources = sum_by(
        aggregates.social(), [*PAGE_DAY, "source"], "sessions", "page_views"
    )
    regions = traffic.region_report(aggregates.regions(), site)
    outlets = traffic.outlet_report(
        aggregates.referrals(), traffic.outlet_lookup(inputs.outlets), site
    )
    acquisition = traffic.acquisition(join_campaigns(channels), site, group_cols)
    return {
        "all_traffic": traffic.all_traffic(
            acquisition,
            traffic.page_metrics(join_campaigns(engagement), site),
            group_cols,
        ),
        "social_traffic": traffic.social_traffic(
            join_campaigns(social_sources), site, group_cols
        ),
        "geography_traffic": traffic.geography_traffic(join_campaigns(regions), site),
        "media_referrals": traffic.media_referrals(join_campaigns(outlets), site),
    }
