"""Repairs, refreshes and exports a warehouse between loads. Only affected partitions are rewritten."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pagetide.operators import star_schema, upkeep
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.session import run_concurrently
from pagetide.settings import Site
from pagetide.sources import csv_files, schemas, scratch
from pagetide.sources.warehouse import ParquetWarehouse


def export_last_load(facts: Mapping[str, DataFrame], folder: str) -> None:
    """Export the rows of the last complete load as CSV, one folder per fact, replacing the previous export."""
    csv_files.write_bundle(star_schema.last_load(facts), folder)


def repair_facts(warehouse: ParquetWarehouse) -> DataFrame:
    """Remove leftover rows from retried or interrupted loads and return before/after statistics per fact and day."""
    watermark = warehouse.mark()

    def repair_table(name: str) -> DataFrame:
        table = warehouse.tables[name]
        existing_rows = table.read()
        counts_before = existing_rows.groupBy("event_date").agg(
            count("*").alias("rows_before")
        )
        valid_counts = (
            upkeep.repair_fact(existing_rows, watermark)
            .groupBy("event_date")
            .agg(count("*").alias("rows_kept"))
        )
        daily_counts = scratch.save(
            counts_before.join(valid_counts, "event_date", "left")
        )
        affected_days = table.partitions_of(
            daily_counts.filter(~col("rows_before").eqNullSafe(col("rows_kept")))
        )
        if affected_days:
            table.rewrite(
                upkeep.repair_fact(table.read(affected_days), watermark), affected_days
            )

        stats_after = (
            table.read()
            .groupBy("event_date")
            .agg(
                count("*").alias("rows_after"),
                F.max("date_added").alias("last_added"),
                F.sum(col(schemas.FACT_MEASURES[name]).cast("double")).alias("total"),
            )
        )
        comparison = daily_counts.join(stats_after, "event_date", "left").fillna(
            0, ["rows_after", "total"]
        )
        return comparison.select(
            lit(name).alias("fact"),
            "event_date",
            "rows_before",
            *stats_after.columns[1:],
        )

    return union_by_name(
        run_concurrently(warehouse.spark, repair_table, schemas.FACTS).values()
    )


def merge_duplicate_pages(warehouse: ParquetWarehouse) -> None:
    """Deduplicate pages to one id per title, since every load writes a page's traffic once for each of its ids.

    Facts are remapped first, so an interrupted run leaves no orphaned rows and a rerun completes the merge.
    """
    id_mapping = Lookup.of(upkeep.duplicate_title_ids(warehouse.pages()))

    def remap_page_ids(name: str) -> None:
        table = warehouse.tables[name]
        affected_days = table.partitions_of(
            id_mapping.restrict(table.read(), "page_id")
        )
        if affected_days:
            table.rewrite(
                upkeep.with_merged_pages(table.read(affected_days), id_mapping)
            )

    run_concurrently(warehouse.spark, remap_page_ids, schemas.FACTS)
    warehouse.retire_pages(id_mapping.rows.filter("page_id != kept_id"))


def refresh_pages(
    warehouse: ParquetWarehouse, snapshots: DataFrame, site: Site
) -> DataFrame:
    """Update stale content types and return the stored dimension with each page's previous type and `action`."""
    refreshed_pages = scratch.save(
        upkeep.refresh_page_attributes(warehouse.pages(), snapshots, site)
    )
    warehouse.update_pages(refreshed_pages.filter(col("action") == "updated"))
    return warehouse.pages().join(
        refreshed_pages.select("page_id", "old_page_type", "action"), "page_id"
    )


def reclassify_media(warehouse: ParquetWarehouse, outlets: DataFrame) -> DataFrame:
    """Reclassify stored media referrals against the outlet list and return the fact with each row's `action`."""
    table = warehouse.tables["referrals_media"]
    refreshed_referrals = scratch.save(
        upkeep.refresh_media_outlets(table.read(), outlets)
    )
    affected_days = table.partitions_of(
        refreshed_referrals.filter(col("action") == "updated")
    )
    if affected_days:
        table.rewrite(refreshed_referrals.filter(table.within(affected_days)))
    return refreshed_referrals
