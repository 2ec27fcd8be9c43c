"""Reconciliation queries for reattributed or excluded traffic and gaps in manually maintained lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.operators import delivery, domains, pages, reconciliation, title_matching
from pagetide.settings import configured_sites
from pagetide.sources.dataset import Dataset


def hit_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, early and incomplete hits per day."""
    return delivery.delivery_faults(Dataset(spark, data_dir).hits)


def attribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic reattributed from each reported channel to each corrected channel."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.attribution_shift(dataset.hits, dataset.site)


def configured_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attribution under the configured and default rules, using example settings if none are configured."""
    site = configured_sites(spark, example="example_own_rules.toml")[0]
    return reconciliation.rule_changes(Dataset(spark, data_dir).hits, site)


def lost_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions excluded from the dashboard, with the exclusion reason."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.lost_conversions(dataset.hits, dataset.site)


def traffic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of daily views covered by the reports, with exclusion reasons for the rest."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.traffic_coverage(
        dataset.hits, dataset.snapshots, dataset.site
    )


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose snapshot title differs from the title reported in their hits."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.title_mismatches(dataset.hits, dataset.snapshots)


def near_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match visited titles to stored pages that differ only by case, whitespace or a changed word."""
    dataset = Dataset(spark, data_dir)
    return title_matching.near_title_matches(dataset.hits, dataset.pages, dataset.site)


def referral_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views by referrer category."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.referral_categories(
        dataset.hits, dataset.outlets, dataset.site
    )


def unlisted_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referral sources missing from the media outlet lookup table."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.unlisted_referrers(
        dataset.hits, dataset.outlets, dataset.site
    )


def media_subdomain_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily referrals per outlet, including subdomains, and the sessions missed by exact matching."""
    dataset = Dataset(spark, data_dir)
    return domains.subdomain_referrals(dataset.hits, dataset.outlets, dataset.site)


def metadata_misreadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the program and content type in each page's schema JSON with the values the catalog extracts."""
    dataset = Dataset(spark, data_dir)
    return pages.metadata_misreadings(dataset.snapshots, dataset.site)
