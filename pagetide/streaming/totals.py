"""Streaming aggregations: daily page metrics, hourly channel traffic and trending pages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from pagetide.functions.attribution import corrected_channel
from pagetide.functions.events import is_page_view
from pagetide.functions.times import interval, slot_start
from pagetide.functions.titles import is_content_page, stripped_title
from pagetide.operators import metrics
from pagetide.operators.joins import union_by_name
from pagetide.operators.ordering import top_n_per_group
from pagetide.operators.reports import PAGE_DAY, sum_by
from pagetide.sources import scratch
from pagetide.sources.schemas import DATE, DOUBLE, HITS, LONG, TEXT, TIMESTAMP, schema
from pagetide.streaming.job import (
    DELIVERY_COLUMNS,
    StreamJob,
    held,
    is_too_late,
    with_received_date,
)
from pagetide.streaming.state import AppendLog, RunningTotals


class PageMetrics(StreamJob):
    """Maintains daily views, exact distinct user counts and engagement per page.

    Hits can be arbitrarily late, so the users seen per page and day are retained indefinitely. Each day is hashed
    by title into `BUCKETS` partitions, so a few late hits rewrite only their own buckets.
    """

    USED = (*DELIVERY_COLUMNS, *PAGE_DAY, "user_id", "event_name", "engagement_seconds")
    BUCKETS = 8

    @property
    def _daily(self) -> RunningTotals:
        measure_schema = schema(
            page_views=LONG, total_users=LONG, engagement_seconds=LONG
        )
        fields = [
            *schema(page_title=TEXT, event_date=DATE),
            *measure_schema,
            *schema(engagement_duration=DOUBLE, bucket=LONG),
        ]
        table = self.table("page_metrics", StructType(fields), "bucket")
        return RunningTotals(
            table, PAGE_DAY, measure_schema.names, [metrics.engagement_duration()]
        )

    @property
    def _users(self) -> AppendLog:
        return self.log(
            "page_users",
            schema(page_title=TEXT, event_date=DATE, user_id=LONG),
            "event_date",
        )

    def process(self, hits: DataFrame, batch_id: int) -> None:
        columns = [
            stripped_title(self.site),
            "event_date",
            "user_id",
            "event_name",
            "engagement_seconds",
        ]
        with self.unseen(hits.dropna(subset=PAGE_DAY), batch_id, *columns) as new_hits:
            # Put `user_id` first: the join sorts by its leading key, and numbers sort much faster than titles.
            batch_users = new_hits.select("user_id", *PAGE_DAY).dropna().distinct()
            seen_users = self._users.before(
                batch_id, self._users.table.partitions_of(new_hits)
            )
            with held(
                batch_users.join(seen_users, batch_users.columns, "left_anti")
            ) as new_users:
                metric_columns = {
                    metric.name: metric.value
                    for metric in (metrics.page_views(), metrics.engagement_seconds())
                }
                increments = union_by_name(
                    [
                        new_hits.withColumns(metric_columns),
                        new_users.withColumn("total_users", lit(1)),
                    ]
                )
                bucket = unix_date("event_date") * self.BUCKETS + pmod(
                    xxhash64("page_title"), self.BUCKETS
                )
                self._daily.add(increments.withColumn("bucket", bucket), batch_id)
                self._users.add(new_users, batch_id)

    def result(self) -> DataFrame:
        return self._daily.read().drop("engagement_seconds")


class ChannelTraffic(StreamJob):
    """Maintains hourly hits, views and conversions per corrected channel, and quarantines hits that arrive too late."""

    @property
    def _hourly(self) -> RunningTotals:
        key_schema = schema(hour_start=TIMESTAMP, channel=TEXT)
        measure_schema = schema(hit_count=LONG, page_views=LONG, conversions=LONG)
        return RunningTotals(
            self.table(
                "hourly", StructType([*key_schema, *measure_schema, *schema(day=DATE)])
            ),
            key_schema.names,
            measure_schema.names,
        )

    @property
    def _too_late(self) -> AppendLog:
        return self.log(
            "too_late",
            StructType([*HITS, *schema(received_date=DATE)]),
            "received_date",
        )

    def process(self, hits: DataFrame, batch_id: int) -> None:
        traffic_metrics = [
            metrics.count("hit_count"),
            metrics.page_views(),
            metrics.conversions(self.site),
        ]
        with self.unseen(hits, batch_id, *hits.drop("event_id").columns) as new_hits:
            increments = new_hits.filter(~is_too_late()).select(
                to_date("event_ts").alias("day"),
                slot_start(col("event_ts"), timedelta(hours=1)).alias("hour_start"),
                corrected_channel(self.site),
                *(metric.value.alias(metric.name) for metric in traffic_metrics),
            )
            hourly = self._hourly
            hourly.add(
                scratch.save(
                    sum_by(increments, ["day", *hourly.keys], *hourly.measures)
                ),
                batch_id,
            )
            self._too_late.add(
                with_received_date(new_hits.filter(is_too_late())), batch_id
            )

    def result(self) -> DataFrame:
        return self._hourly.read()

    def set_aside(self) -> DataFrame:
        """Return the hits that arrived too late to be counted."""
        return self._too_late.read().drop("received_date")


class TrendingPages(StreamJob):
    """Maintains view counts per page over 24-hour sliding windows that start every six hours."""

    USED = (*DELIVERY_COLUMNS, "event_name", "page_title")
    WINDOW, STEP = timedelta(hours=24), timedelta(hours=6)
    LIST_LENGTH = 5

    @property
    def _counts(self) -> RunningTotals:
        table_schema = schema(
            window_start=TIMESTAMP, page_title=TEXT, page_views=LONG, day=DATE
        )
        return RunningTotals(
            self.table("window_views", table_schema),
            ["window_start", "page_title"],
            ["page_views"],
        )

    def process(self, hits: DataFrame, batch_id: int) -> None:
        views = hits.filter(
            is_page_view() & is_content_page(self.site) & ~is_too_late()
        )
        step_start = slot_start(col("event_ts"), self.STEP).alias("step")
        window_starts = (
            col("step") - interval(offset * self.STEP)
            for offset in range(self.WINDOW // self.STEP)
        )
        with self.unseen(
            views, batch_id, stripped_title(self.site), step_start
        ) as new_views:
            views_by_step = scratch.save(
                new_views.groupBy("page_title", "step").agg(
                    count("*").alias("page_views")
                )
            )
            views_by_window = views_by_step.withColumn(
                "window_start", explode(array(*window_starts))
            )
            self._counts.add(
                views_by_window.withColumn("day", to_date("window_start")), batch_id
            )

    def result(self) -> DataFrame:
        """Return the most viewed pages in each window, including windows that are still open."""
        sort_order = [desc("page_views"), "page_title"]
        top_pages = top_n_per_group(
            self._counts.read(), ["window_start"], sort_order, self.LIST_LENGTH
        )
        return top_pages.select("window_start", "position", "page_title", "page_views")
