"""Queries that run the ingestion jobs in scratch space: raw hits, the outlet sheet and exported reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from pagetide.functions.attribution import UNPREFIXED_SCOPE
from pagetide.functions.times import DateRange, start_of_day
from pagetide.jobs import exported_reports, landing, retention
from pagetide.jobs.exported_reports import ExportStore
from pagetide.jobs.retried_hits import MergedHitStore
from pagetide.operators import delivery, traffic
from pagetide.operators.exports import REPORT_SCOPES, union_scopes
from pagetide.operators.joins import union_by_name
from pagetide.operators.reports import sum_by
from pagetide.session import run_concurrently
from pagetide.sources import csv_files, schemas, scratch
from pagetide.sources.dataset import Dataset
from pagetide.streaming.replay import replay
from pagetide.streaming.retried_hits import RetriedHits

LANDED_MONTH = DateRange(date(2024, 2, 1), date(2024, 2, 29))
SECOND_MERGE_FROM = date(2023, 7, 10)
STREAMED_FROM = date(2024, 2, 21)
EXPIRY_DATE = date(2024, 3, 10)


def land_hits(
    spark: SparkSession, data_dir: str, dates: DateRange = LANDED_MONTH
) -> DataFrame:
    """Write deduplicated hits partitioned by day, and return a delivery summary for the date range."""
    store = landing.HitStore(spark, scratch.new_path(spark, "landing"))
    store.land(Dataset(spark, data_dir).hits)
    return delivery.delivery_summary(store.read(dates))


def merge_retried_hits(
    spark: SparkSession, data_dir: str, streamed_from: date = STREAMED_FROM
) -> DataFrame:
    """Merge earlier hit deliveries as a batch and later ones as a stream, and return one row per hit."""
    data = Dataset(spark, data_dir)
    store_path = scratch.new_path(spark, "merged_hits")
    is_earlier = col("received_ts") < start_of_day(streamed_from)
    MergedHitStore(spark, store_path).merge(data.deliveries.filter(is_earlier))
    return replay(
        RetriedHits(spark, store_path, data.site), data.deliveries.filter(~is_earlier)
    )


def expire_inactive_users(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXPIRY_DATE,
    retention_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Load current and archived hits, erase inactive users' ids, and return daily counts before and after."""
    data = Dataset(spark, data_dir)
    store = landing.HitStore(spark, scratch.new_path(spark, "landing"))

    def count_by_day(suffix: str) -> DataFrame:
        id_counts = (
            count_distinct(f"{entity}_id").alias(f"{entity}s_{suffix}")
            for entity in ("user", "session")
        )
        return (
            store.everything()
            .groupBy("event_date")
            .agg(count("*").alias("hit_count"), *id_counts)
        )

    store.land(data.hits, data.table("archived_hits"))
    counts_before = scratch.save(count_by_day("before").drop("hit_count"))
    changes = retention.expire_inactive_users(store, run_date, retention_days)
    daily_counts = union_by_name([counts_before, changes, count_by_day("after")])
    return sum_by(daily_counts, ["event_date"], *daily_counts.columns[1:]).fillna(0)


def restate_late_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily page metrics from on-time hits, merge late-arriving hits, and return the changes."""
    data = Dataset(spark, data_dir)
    daily_metrics = landing.DailyPageMetrics(
        spark, scratch.new_path(spark, "page_figures"), data.site
    )
    daily_metrics.load_on_time(data.hits)
    return daily_metrics.restate(data.hits)


def import_referral_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the outlet list through CSV and add the row count per source."""
    csv_path = scratch.new_path(spark, "referral_sites")
    csv_files.write_csv(Dataset(spark, data_dir).outlets, csv_path)
    return traffic.with_source_row_count(csv_files.read_outlet_sheet(spark, csv_path))


def import_engagement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the raw lines of the engagement report, and return each line's status and typed fields."""
    store = ExportStore(spark, scratch.new_path(spark, "exports"))
    lines = store.import_engagement_lines(
        Dataset(spark, data_dir).table("engagement_lines")
    )
    return lines.select("line_id", "status", *schemas.ENGAGEMENT_REPORT.names)


def correct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the attribution of every row in the exported session and conversion reports."""
    data = Dataset(spark, data_dir)
    exports = union_scopes(
        {report: data.table(f"{report}_export") for report in REPORT_SCOPES}
    )
    return traffic.correct_traffic(exports, UNPREFIXED_SCOPE, data.site).select(
        "scope", "row_id", "page_title", *UNPREFIXED_SCOPE
    )


def merge_report_pulls(
    spark: SparkSession, data_dir: str, second_merge_from: date = SECOND_MERGE_FROM
) -> DataFrame:
    """Load the earlier pulls of both reports, merge the later ones, and return the current rows."""
    data = Dataset(spark, data_dir)
    store = ExportStore(spark, scratch.new_path(spark, "exports"))
    is_later = col("pulled_ts") >= start_of_day(second_merge_from)

    def merge_in_two_batches(report: str) -> DataFrame:
        for batch_filter in (~is_later, is_later):
            store.merge_pulls(
                report, data.table(f"{report}_export").filter(batch_filter)
            )
        return store.current(report)

    return union_scopes(run_concurrently(spark, merge_in_two_batches, REPORT_SCOPES))


def load_exported_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three exported reports and return the resulting `traffic_all` fact table."""
    data = Dataset(spark, data_dir)
    store = ExportStore(spark, scratch.new_path(spark, "exports"))
    store.import_all(data)
    warehouse = data.warehouse_copy("dim_pages")
    exported_reports.load_exported_reports(store, warehouse, data.site)
    return warehouse.fact("traffic_all").drop("date_added")


def sorted_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported session report as sorted files, and return each row with its position."""
    export_df = (
        Dataset(spark, data_dir)
        .table("session_export")
        .select("row_id", "page_title", "event_date", "sessions")
    )
    sorted_df = exported_reports.write_sorted_report(
        export_df, scratch.new_path(spark, "sorted_report")
    )
    return sorted_df.select(
        "row_id", "position", "page_title", "event_date", "sessions"
    )
