"""Audit, maintenance, export and dashboard queries for the warehouse's star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs import maintenance
from pagetide.operators import dashboards, star_schema, upkeep
from pagetide.sources import csv_files, schemas, scratch
from pagetide.sources.dataset import Dataset
from pagetide.sources.warehouse import read_facts


def export_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the last complete load as CSV, then read it back."""
    export_dir = scratch.new_path(spark, "export")
    maintenance.export_last_load(Dataset(spark, data_dir).facts, export_dir)
    return star_schema.union_facts(csv_files.read_bundle(spark, export_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each stored load for orphaned, ambiguous and duplicate rows, and report whether it completed."""
    dataset = Dataset(spark, data_dir)
    return upkeep.warehouse_audit(dataset.pages, dataset.facts)


def missing_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous date ranges not covered by any load, as backfill windows."""
    return upkeep.missing_load_days(Dataset(spark, data_dir).facts)


def repair_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove fact rows left over from retried and interrupted loads, and compare each day before and after."""
    return maintenance.repair_facts(
        Dataset(spark, data_dir).warehouse_copy(*schemas.FACTS)
    )


def merge_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge titles stored under multiple IDs and return the warehouse's control totals."""
    warehouse = Dataset(spark, data_dir).warehouse_copy(*schemas.STAR_SCHEMA)
    maintenance.merge_duplicate_pages(warehouse)
    return star_schema.inventory(warehouse.pages(), read_facts(warehouse))


def refresh_page_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page dimension with content types refreshed from the current HTML."""
    dataset = Dataset(spark, data_dir)
    return maintenance.refresh_pages(
        dataset.warehouse_copy("dim_pages"), dataset.snapshots, dataset.site
    )


def reclassify_media_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the media referrals with outlets updated from the current lookup table."""
    dataset = Dataset(spark, data_dir)
    return maintenance.reclassify_media(
        dataset.warehouse_copy("referrals_media"), dataset.outlets
    )


def channel_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sessions, conversions and views by content type and channel."""
    dataset = Dataset(spark, data_dir)
    return dashboards.channel_dashboard(dataset.pages, dataset.table("traffic_all"))


def page_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's totals across the four fact tables, with its top social network, country and outlet."""
    dataset = Dataset(spark, data_dir)
    return dashboards.page_scorecard(dataset.pages, dataset.facts)
