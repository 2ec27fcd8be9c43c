"""Loads hits into the warehouse through scheduled incremental loads and historical backfills."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, timedelta
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagetide.functions.times import DateRange
from pagetide.operators import star_schema, upkeep
from pagetide.operators.joins import Lookup
from pagetide.operators.reports import flag_duplicates
from pagetide.operators.site_reports import SiteReports
from pagetide.session import run_concurrently, small_tasks
from pagetide.settings import Site
from pagetide.sources import csv_files, schemas, scratch
from pagetide.sources.dataset import Inputs
from pagetide.sources.partitioned import collect_distinct_days
from pagetide.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

BACKFILL_CHUNK_DAYS = 45
# Source report for each fact table.
FACT_REPORTS = {
    "referrals_media": SiteReports.media_referrals,
    "traffic_social": SiteReports.social_traffic,
    "traffic_geography": SiteReports.geography_traffic,
    "traffic_all": SiteReports.all_traffic,
}


class MissingStartError(ValueError):
    """Raised when the start date of a load cannot be determined."""


class SkippedDaysError(ValueError):
    """Raised when a load would advance the watermark past days that were never loaded."""


def get_next_load_window(warehouse: Warehouse, run_date: date) -> DateRange:
    """Return the date range from the warehouse watermark to the day before `run_date`."""
    watermark = warehouse.mark()
    if watermark is None:
        raise MissingStartError(
            f"{schemas.WATERMARK_FACT} is empty, so there is no mark. Run a backfill first."
        )
    return DateRange(watermark, run_date - timedelta(days=1))


def append_new_pages(warehouse: Warehouse, catalog: DataFrame, site: Site) -> int:
    """Append new catalog titles to the page dimension with new surrogate keys and return the number added."""
    new_pages = star_schema.find_new_pages(catalog, warehouse.pages(), site)
    new_pages, count = scratch.save_and_measure(new_pages, F.count("*"))
    if count:
        warehouse.append_pages(
            star_schema.assign_surrogate_keys(new_pages, warehouse.greatest_id())
        )
    log.info("Added %d pages", count)
    return count


def build_window_reports(inputs: Inputs, window: DateRange) -> SiteReports:
    """Build the reports for a load window. One id-only scan flags duplicates for the catalog and all four facts."""
    with small_tasks(inputs.hits.sparkSession):
        return SiteReports(
            replace(inputs, hits=flag_duplicates(inputs.hits.filter(window.covers()))),
            window,
        )


def prepare_facts(
    reports: SiteReports,
    warehouse: Warehouse,
    run_date: date,
    names: Iterable[str] = FACT_REPORTS,
) -> dict[str, DataFrame]:
    """Append new catalog pages to the warehouse, look up their ids, and return the named facts, ready to write.

    Hits are aggregated into scratch storage while the dimension is updated, since only the last step needs page ids.
    """

    def update_page_dimension() -> Lookup:
        append_new_pages(warehouse, reports.catalog.rows, reports.site)
        return star_schema.page_ids(warehouse.pages())

    with small_tasks(warehouse.spark):
        page_ids, aggregated_reports = run_concurrently(
            warehouse.spark, call, [update_page_dimension, reports.sharing_work]
        ).values()

    def build_fact(name: str) -> DataFrame:
        return star_schema.fact_rows(
            name, FACT_REPORTS[name](aggregated_reports), page_ids, run_date
        )

    return run_concurrently(warehouse.spark, build_fact, names)


def write_facts(
    warehouse: Warehouse, facts: dict[str, DataFrame], days: Collection[date]
) -> None:
    """Write the facts for `days`. The watermark fact is written last, so an interrupted load is reprocessed."""
    staged_facts = run_concurrently(
        warehouse.spark, lambda name: scratch.save(facts[name]), facts
    )
    non_watermark_names = [name for name in facts if name != schemas.WATERMARK_FACT]
    run_concurrently(
        warehouse.spark,
        lambda name: warehouse.write_fact(name, staged_facts[name], days),
        non_watermark_names,
    )
    if schemas.WATERMARK_FACT in facts:
        warehouse.write_fact(
            schemas.WATERMARK_FACT, staged_facts[schemas.WATERMARK_FACT], days
        )
    log.info("Wrote %s for %d days", ", ".join(facts), len(days))


def incremental_load(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date,
    export_folder: str | None = None,
    before_write: Callable[[str], None] = csv_files.announce,
) -> DateRange:
    """Load the warehouse through the day before `run_date` and return the loaded window.

    The four facts, the watermark and the export are committed together. A run that fails before the commit leaves them
    unchanged and can simply be retried, although any new pages remain. An empty window loads nothing, so the job is
    safe to run twice on the same day. `before_write` is called for each step, as described in `Load`.

    Raises:
        MissingStartError: The warehouse has never been loaded.
    """
    window = get_next_load_window(warehouse, run_date)
    if window.days:
        facts = prepare_facts(build_window_reports(inputs, window), warehouse, run_date)
        warehouse.publish(Load(facts, window.days, export_folder, before_write))
    else:
        warehouse.finish_publishing()
        if export_folder:
            csv_files.recover_bundle(warehouse.spark, export_folder)
    log.info("The warehouse is up to date for %s", run_date)
    return window


def backfill(
    inputs: Inputs,
    warehouse: Warehouse,
    start: date | None,
    end: date,
    days_per_part: int = BACKFILL_CHUNK_DAYS,
) -> None:
    """Backfill the days from `start` to `end` into an empty warehouse or a gap in its history.

    Pages are selected once for the whole range. Facts are then computed and written in chunks, which bounds both
    the shuffle size and the work lost on failure: completed days are not reloaded.
    Rows get the day after `end` as their load date, which is where the next incremental load starts.

    Raises:
        MissingStartError: `start` is None.
        SkippedDaysError: `start` is after the watermark.
    """
    if start is None:
        raise MissingStartError("A backfill needs a start date.")
    watermark = warehouse.mark() or start
    window = DateRange(start, end)
    if start > watermark:
        raise SkippedDaysError(
            f"The days from {watermark} on are not loaded yet, so a backfill can't start on {start}."
        )
    pending_days = sorted(
        set(window.days)
        - collect_distinct_days(warehouse.fact(schemas.WATERMARK_FACT, window.days))
    )
    reports = build_window_reports(inputs, window) if pending_days else None
    with warehouse.holding_mark(watermark) if end >= watermark else nullcontext():
        for offset in range(0, len(pending_days), days_per_part):
            days = pending_days[offset : offset + days_per_part]
            write_facts(
                warehouse,
                prepare_facts(
                    reports.on_days(days), warehouse, end + timedelta(days=1)
                ),
                days,
            )


def fill_gaps(archive: Inputs, warehouse: Warehouse) -> None:
    """Backfill each range of consecutive days missing from `traffic_all` using archived hits, oldest first.

    Each gap is a separate load with its own page selection and is published atomically. Existing rows never change:
    rows are only added for days on which a fact has none. Their load date is capped at the watermark, so the window of
    the next scheduled load is unaffected.
    """
    warehouse.finish_publishing()
    watermark = warehouse.mark()
    archived_days = collect_distinct_days(archive.hits)
    gaps = upkeep.missing_load_days(
        {schemas.WATERMARK_FACT: warehouse.fact(schemas.WATERMARK_FACT)}
    )
    for start, end in sorted(gaps.select("first_date", "last_date").collect()):
        window = DateRange(start, end)
        if archived_days.isdisjoint(window.days):
            continue
        facts = prepare_facts(
            build_window_reports(archive, window),
            warehouse,
            min(end + timedelta(days=1), watermark),
        )
        warehouse.publish(
            Load(
                {
                    name: _filter_to_unloaded_days(warehouse, name, rows, window)
                    for name, rows in facts.items()
                }
            )
        )
        log.info("Filled the gap from %s to %s", start, end)


def _filter_to_unloaded_days(
    warehouse: Warehouse, name: str, rows: DataFrame, window: DateRange
) -> DataFrame:
    unloaded_days = set(window.days) - collect_distinct_days(
        warehouse.fact(name, window.days)
    )
    return rows.filter(col("event_date").isin(sorted(unloaded_days)))
