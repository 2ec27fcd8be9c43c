"""Maintains daily user sketches and bitmaps per page for approximate or exact reach over any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType

from pagetide.functions.events import has_event_date
from pagetide.functions.times import DateRange
from pagetide.operators import sketches, user_sets
from pagetide.session import small_tasks
from pagetide.settings import Site
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.schemas import DATE, LONG, TEXT, schema

USER_SKETCH_SCHEMA = schema(page_title=TEXT, event_date=DATE, users=BinaryType())
USER_BITMAP_SCHEMA = schema(page_url=TEXT, event_date=DATE, word=LONG, bits=LONG)


class ReachStore:
    """One sketch per page and day. Unlike daily user counts, sketches can be merged, so hits are read only once."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartitionedTable(spark, folder, USER_SKETCH_SCHEMA)

    def summarise(self, hits: DataFrame, site: Site) -> None:
        """Write the sketches for the days in `hits`, which must contain all hits for those days."""
        self._table.overwrite(sketches.daily_reach_sketches(hits, site))

    def page_reach(self) -> DataFrame:
        """Return each page's approximate distinct user count per week, per month and overall."""
        return sketches.page_reach(self._table.read())


class ExactReachStore:
    """One user bitmap per URL and day, for exact distinct user counts over any set of pages and days."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartitionedTable(
            spark, folder, USER_BITMAP_SCHEMA, sort_by=["page_url", "word"]
        )

    def add(self, hits: DataFrame) -> None:
        """Idempotently merge the users in `hits` into the daily bitmaps. Late-arriving hits can be added separately."""
        days = self._table.partitions_of(hits.filter(has_event_date()))
        daily_bitmaps = user_sets.daily_user_bitmaps(hits)
        if days & self._table.partitions():
            daily_bitmaps = user_sets.union_bitmaps(
                daily_bitmaps.unionByName(self._table.read(days))
            )
        with small_tasks(hits.sparkSession):
            self._table.rewrite(daily_bitmaps)

    def reach(
        self, page_sets: DataFrame, ranges: Sequence[DateRange], label: str = "campaign"
    ) -> DataFrame:
        """Count distinct users per page set and date range (see `user_sets.reach`), reading only the matching days."""
        days = {
            day
            for day in self._table.partitions()
            for date_range in ranges
            if date_range.start <= day <= date_range.end
        }
        return user_sets.reach(self._table.read(days), page_sets, label, ranges)
