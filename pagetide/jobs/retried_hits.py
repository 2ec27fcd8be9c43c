"""Merges duplicate, late and partial deliveries from a retrying collector into one stored row per hit."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, trunc

from pagetide.functions.events import arrived_late, has_event_date
from pagetide.functions.times import DateRange
from pagetide.operators.joins import BloomFilter
from pagetide.operators.reports import declare_unique
from pagetide.operators.retries import MERGED_HITS, remerge_hits, merge_deliveries
from pagetide.session import small_tasks
from pagetide.sources import scratch
from pagetide.sources.amended import AmendedTable
from pagetide.sources.partitioned import PartitionedTable, collect_distinct_days
from pagetide.sources.schemas import DATE, HITS, LONG, schema

# Ids that differ only in this many low-order bits share an index entry. Must not change for an existing store.
_ID_RANGE_BITS = 10
_INDEX_SCHEMA = schema(id_range=LONG, event_date=DATE, month=DATE)


class MergedHitStore:
    """One row per hit, partitioned by date, with an index mapping id ranges to the partitions that may contain them.

    A retry does not always identify its hit's partition, since either the retry or the stored hit may lack the date.
    The index locates the partition regardless of age. It has about one entry per thousand hits when ids increase over
    time, and one entry per hit when they are random. It is updated before the hits are written, so a crash can leave
    extra entries but never missing ones.

    Every batch contains a few retries for each recent day. These are stored as amendments (see `sources.amended`), so
    write volume scales with the size of the batch rather than with the partitions it touches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        base_table = PartitionedTable(
            spark,
            f"{folder}/hits",
            MERGED_HITS,
            sort_by=["event_id"],
            stragglers=_is_undated_or_late,
        )
        self._hits = AmendedTable(base_table, f"{folder}/amendments", "event_id")
        self._index = PartitionedTable(
            spark, f"{folder}/id_index", _INDEX_SCHEMA, "month", sort_by=["id_range"]
        )

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert the delivered hits. Deliveries may arrive out of order or more than once."""
        with small_tasks(self.spark), scratch.short_lived(self.spark):
            incoming_hits = merge_deliveries(deliveries, _materialize_by_day)
            bound_exprs = F.min("id_range").alias("first"), F.max("id_range").alias(
                "last"
            )
            entries, bounds = scratch.save_and_observe(
                _build_index_entries(incoming_hits), *bound_exprs
            )
            existing_entries = self._index.read().filter(
                col("id_range").between(bounds["first"], bounds["last"])
            )
            candidate_days = collect_distinct_days(
                existing_entries.join(entries, "id_range", "left_semi")
            )
            self._extend_index(scratch.save(entries.subtract(existing_entries)))
            new_hits = (
                self._update_known(incoming_hits, candidate_days)
                if candidate_days
                else incoming_hits
            )
            self._hits.insert(new_hits, collect_distinct_days(entries))

    def read(self, dates: DateRange | None = None) -> DataFrame:
        """Return all hits, or those in `dates`, with `last_received_ts` and whether a retry `restored` a field."""
        hits = self._hits.read(None if dates is None else dates.days)
        is_restored = col("restored_from").isNotNull().alias("restored")
        return declare_unique(hits.select(*HITS.names, "last_received_ts", is_restored))

    def exists(self) -> bool:
        """Return whether any hits have ever been merged into this store."""
        return bool(self._index.partitions())

    def everything(self) -> DataFrame:
        """Return all hits in their storage schema."""
        return self._hits.read()

    def settle(self, before: date | None = None) -> None:
        """Compact amendments into the base table. If `before` is given, only earlier dated partitions are compacted.

        A compacted partition is read without a join, and its files in `hits` are complete for plain Parquet readers.
        """
        amended_days = self._hits.pending()
        self._hits.settle(
            {
                day
                for day in amended_days
                if before is None or day is not None and day < before
            }
        )

    def revise(
        self, days: Collection[date | None], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions for `days` by applying `transform`, which must not change event ids or dates."""
        self._hits.revise(days, transform)

    def _extend_index(self, entries: DataFrame) -> None:
        if months := self._index.partitions_of(entries):
            self._index.append(entries)
            self._index.compact(months)

    def _update_known(
        self, incoming_hits: DataFrame, candidate_days: Collection[date | None]
    ) -> DataFrame:
        """Amend the existing hits that `incoming_hits` changes and return the hits that are not stored yet."""
        existing_hits = scratch.save(
            self._hits.look_up(incoming_hits, candidate_days).select(*MERGED_HITS.names)
        )
        id_filter = BloomFilter.of(existing_hits, "event_id")
        candidates = _materialize_by_day(id_filter.passing(incoming_hits, "event_id"))
        retried_hits = candidates.join(existing_hits, "event_id", "left_semi")
        self._hits.amend(
            existing_hits,
            scratch.save(
                remerge_hits(existing_hits.unionByName(retried_hits)).subtract(
                    existing_hits
                )
            ),
        )
        return id_filter.stopped(incoming_hits, "event_id").unionByName(
            candidates.join(existing_hits, "event_id", "left_anti")
        )


def _is_undated_or_late() -> Column:
    return ~has_event_date() | arrived_late()


def _materialize_by_day(hits: DataFrame) -> DataFrame:
    return scratch.save(hits.hint("rebalance", "event_date"))


def _build_index_entries(hits: DataFrame) -> DataFrame:
    id_range = shiftright("event_id", _ID_RANGE_BITS).alias("id_range")
    return hits.select(
        id_range, "event_date", trunc("event_date", "month").alias("month")
    ).distinct()
