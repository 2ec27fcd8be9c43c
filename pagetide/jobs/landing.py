"""Ingests raw hits into date-partitioned tables and restates daily page metrics for late-arriving hits."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pagetide.functions.events import arrived_late, has_event_date
from pagetide.functions.times import DateRange
from pagetide.functions.titles import stripped_title
from pagetide.operators import metrics
from pagetide.operators.joins import BloomFilter, union_by_name
from pagetide.operators.metrics import Metric
from pagetide.operators.reports import PAGE_DAY, declare_unique, report
from pagetide.session import run_concurrently, small_tasks
from pagetide.settings import Site
from pagetide.sources import schemas, scratch
from pagetide.sources.partitioned import PartitionedTable

PAGE_METRICS_SCHEMA = schemas.schema(
    page_title=schemas.TEXT,
    event_date=schemas.DATE,
    page_views=schemas.LONG,
    total_users=schemas.LONG,
)


class HitStore:
    """Deduplicated hits partitioned by date, with a separate quarantine table for undated hits.

    Hits are deduplicated once at ingestion, so reports built on `read` skip that shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        # Hits in a session share most values, so sorting by session improves compression and partial aggregation.
        self._store = PartitionedTable(
            spark,
            f"{folder}/hits",
            schemas.HITS,
            sort_by=["session_id", "event_ts"],
            stragglers=arrived_late,
        )
        self._quarantine = PartitionedTable(
            spark, f"{folder}/undated_hits", schemas.HITS
        )

    def land(self, *feeds: DataFrame) -> None:
        """Append hits that are not stored yet. Existing files are never rewritten, and only their ids are read.

        Feeds ingested together may assign ids independently, so each feed is deduplicated separately.
        """
        targets = {True: self._store, False: self._quarantine}
        with small_tasks(self.spark), scratch.short_lived(self.spark):
            days = self._store.partitions_of(union_by_name(feeds))
            existing_hits = union_by_name(
                table.read(days) for table in targets.values()
            )
            new_hits = union_by_name(
                _get_new_hits(hits, existing_hits) for hits in feeds
            )
            run_concurrently(
                self.spark,
                lambda has_date: targets[has_date].append(
                    new_hits.filter(has_event_date() == has_date)
                ),
                targets,
            )

    def read(self, dates: DateRange | None = None) -> DataFrame:
        """Return the dated hits, pruning partitions to `dates` if given."""
        return declare_unique(self._store.read(None if dates is None else dates.days))

    def quarantined(self) -> DataFrame:
        """Return the hits that arrived without an event date."""
        return self._quarantine.read()

    def everything(self) -> DataFrame:
        """Return all hits, including quarantined ones."""
        return self._store.read().unionByName(self._quarantine.read())

    def revise(
        self, days: Collection[date | None], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for `days` by applying `transform`. A None entry selects the quarantine table."""
        for table, table_days in (
            (self._store, {*days} - {None}),
            (self._quarantine, {*days} & {None}),
        ):
            if table_days:
                table.rewrite(transform(table.read(table_days)), table_days)
            else:
                table.finish_rewrites()


def _get_new_hits(hits: DataFrame, existing_hits: DataFrame) -> DataFrame:
    """Return distinct hits whose id is not in their target table. Nearly all ids are unique and skip the shuffle."""
    duplicate_filter = BloomFilter.of_repeats([hits, existing_hits], "event_id")
    existing_keys = duplicate_filter.passing(existing_hits, "event_id").select(
        "event_id", has_event_date().alias("dated")
    )
    candidates = (
        duplicate_filter.passing(hits, "event_id")
        .distinct()
        .withColumn("dated", has_event_date())
    )
    new_candidates = (
        candidates.join(existing_keys, existing_keys.columns, "left_anti")
        .drop("dated")
        .hint("rebalance", "event_date")
    )
    return duplicate_filter.stopped(hits, "event_id").unionByName(
        scratch.save(new_candidates)
    )


class DailyPageMetrics:
    """A materialized table of view and user counts per page and day."""

    def __init__(self, spark: SparkSession, folder: str, site: Site):
        self.table = PartitionedTable(spark, folder, PAGE_METRICS_SCHEMA)
        self._site = site

    def _figures(self, hits: DataFrame, *extra_metrics: Metric) -> DataFrame:
        all_metrics = [metrics.page_views(), metrics.total_users(), *extra_metrics]
        return report(
            hits.dropna(subset=PAGE_DAY),
            [stripped_title(self._site), "event_date"],
            all_metrics,
        )

    def load_on_time(self, hits: DataFrame) -> None:
        """Write each day's metrics as of the end of that day, excluding late-arriving hits."""
        self.table.overwrite(self._figures(hits.filter(~arrived_late())))

    def restate(self, hits: DataFrame) -> DataFrame:
        """Upsert the page-days affected by late-arriving hits and return their old and new metrics.

        Each is recomputed from all of its hits because user counts are not additive. This also makes it idempotent.
        """
        days = self.table.partitions_of(hits.filter(arrived_late()))
        new_metrics = self._figures(
            hits.filter(self.table.within(days)),
            metrics.count("late_hits", arrived_late()),
        )
        old_metrics = self.table.read(days).withColumnsRenamed(
            {"page_views": "old_views", "total_users": "old_users"}
        )
        action = (
            when(col("old_views").isNull(), "insert")
            .otherwise("update")
            .alias("action")
        )
        changes = scratch.save(
            new_metrics.filter(col("late_hits") > 0)
            .join(old_metrics, list(PAGE_DAY), "left")
            .select(
                *PAGE_DAY,
                action,
                "late_hits",
                "old_views",
                "old_users",
                "page_views",
                "total_users",
            )
        )
        self.table.upsert(changes, PAGE_DAY)
        return changes
