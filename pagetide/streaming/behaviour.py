"""Streaming user behaviour jobs: view-to-conversion attribution and inactivity-based sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, to_date, xxhash64
from pyspark.sql.types import StructType

from pagetide.functions.events import has_event_name, is_page_view
from pagetide.functions.times import interval, seconds_between, time_slot
from pagetide.operators import metrics
from pagetide.operators.joins import BloomFilter, salted_join, union_by_name
from pagetide.sources import scratch
from pagetide.sources.partitioned import PartitionedTable, collect_distinct_days
from pagetide.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from pagetide.streaming.job import DELIVERY_COLUMNS, StreamJob, is_too_late
from pagetide.streaming.state import BATCH_ID_COLUMN, AppendLog


def _filter_on_time_user_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(col("user_id").isNotNull() & ~is_too_late())


class ViewToGoal(StreamJob):
    """Links each conversion to the user's page views in the preceding 30 minutes, regardless of arrival order.

    A pair is appended by the batch in which its second hit arrives. Every goal is also appended as a standalone row.
    """

    USED = (*DELIVERY_COLUMNS, "user_id", "event_name", "page_title")
    LOOKBACK = timedelta(minutes=30)

    @property
    def _events(self) -> AppendLog:
        table_schema = schema(
            event_id=LONG,
            user_id=LONG,
            event_ts=TIMESTAMP,
            event_name=TEXT,
            page_title=TEXT,
            day=DATE,
        )
        return self.log("views_and_goals", table_schema)

    @property
    def _links(self) -> AppendLog:
        table_schema = schema(
            goal_event_id=LONG,
            goal=TEXT,
            view_event_id=LONG,
            viewed_title=TEXT,
            seconds_before=DOUBLE,
            day=DATE,
        )
        return self.log("links", table_schema)

    def process(self, hits: DataFrame, batch_id: int) -> None:
        views_and_goals = _filter_on_time_user_hits(hits).filter(
            is_page_view() | has_event_name(*self.site.goals)
        )
        columns = [
            "user_id",
            "event_ts",
            "event_name",
            "page_title",
            to_date("event_ts").alias("day"),
        ]
        date_bounds = (
            to_date(col("event_ts") + interval(offset))
            for offset in (-self.LOOKBACK, self.LOOKBACK)
        )
        with self.unseen(views_and_goals, batch_id, *columns) as new_hits:
            prior_hits = self._events.before(
                batch_id,
                collect_distinct_days(
                    new_hits.select(explode(array(*date_bounds)).alias("day")), "day"
                ),
            )
            pairs = [
                self._pairs(
                    views=union_by_name([prior_hits, new_hits]), goals=new_hits
                ),
                self._pairs(views=new_hits, goals=prior_hits),
            ]
            self._links.add(union_by_name([*pairs, self._goals(new_hits)]), batch_id)
            self._events.add(new_hits, batch_id)

    def _goals(self, events: DataFrame) -> DataFrame:
        goals = events.filter(has_event_name(*self.site.goals)).select(
            "event_id", "event_name", "event_ts", "user_id", "day"
        )
        return goals.toDF("goal_event_id", "goal", "goal_ts", "user_id", "day")

    def _pairs(self, views: DataFrame, goals: DataFrame) -> DataFrame:
        """Range-join goals to the user's views via two 30-minute slots, salting skewed users according to their volume."""
        view_ts = col("event_ts")
        goal_ts = col("goal_ts")
        goal_slot = time_slot(goal_ts, self.LOOKBACK)
        goals = self._goals(goals).withColumn(
            "slot", explode(array(goal_slot - 1, goal_slot))
        )
        views = views.filter(is_page_view()).select(
            col("event_id").alias("view_event_id"),
            col("page_title").alias("viewed_title"),
            "user_id",
            view_ts,
            time_slot(view_ts, self.LOOKBACK).alias("slot"),
        )
        # Few views occur near a goal, so prune the rest with a Bloom filter before the shuffle.
        join_key_hash = xxhash64("user_id", "slot").alias("meeting")
        candidate_views = BloomFilter.of(
            goals.select(join_key_hash), "meeting"
        ).passing(views.select("*", join_key_hash), "meeting")
        joined = salted_join(
            scratch.save(candidate_views.drop("meeting")), goals, ["user_id", "slot"]
        )
        pairs = joined.filter(
            view_ts.between(goal_ts - interval(self.LOOKBACK), goal_ts)
        )
        return pairs.withColumn(
            "seconds_before", seconds_between(view_ts, goal_ts).cast("double")
        )

    def result(self) -> DataFrame:
        """Return all goal-view pairs, plus one row with null view columns for each goal that is still unmatched."""
        links = self._links.read().drop("day")
        pairs = links.filter(col("view_event_id").isNotNull())
        goals = links.filter(col("view_event_id").isNull())
        return pairs.unionByName(
            goals.join(
                pairs.select("goal_event_id").distinct(), "goal_event_id", "left_anti"
            )
        )


class UserVisits(StreamJob):
    """Sessionizes each user's hits into visits. An out-of-order hit can merge two visits into one.

    Open and closed visits share one table, partitioned by end date. A batch rewrites only the partitions from its
    earliest hit (minus the idle timeout) onward, since visits that ended earlier cannot change.
    """

    USED = (*DELIVERY_COLUMNS, "user_id", "event_name", "engagement_seconds")
    IDLE_TIME = timedelta(minutes=30)
    _SUMS = schema(hit_count=LONG, page_views=LONG, engagement_seconds=LONG)

    @property
    def _visits(self) -> PartitionedTable:
        span_schema = schema(user_id=LONG, started_ts=TIMESTAMP, ended_ts=TIMESTAMP)
        return self.table(
            "visits", StructType([*span_schema, *self._SUMS, *schema(day=DATE)])
        )

    def process(self, hits: DataFrame, batch_id: int) -> None:
        visit_metrics = [
            metrics.count("hit_count"),
            metrics.page_views(),
            metrics.engagement_seconds(),
        ]
        columns = ["user_id", "event_ts", "event_name", "engagement_seconds"]
        with self.unseen(
            _filter_on_time_user_hits(hits), batch_id, *columns
        ) as new_hits:
            first_day = new_hits.agg(
                to_date(F.min("event_ts") - interval(self.IDLE_TIME))
            ).first()[0]
            if first_day is None:
                return
            # Pre-aggregate by slots as long as the idle timeout, which can't contain a gap between visits.
            # This reduces even a crawler to 48 rows a day.
            partial_visits = new_hits.groupBy(
                "user_id", time_slot(col("event_ts"), self.IDLE_TIME).alias("slot")
            ).agg(
                F.min("event_ts").alias("started_ts"),
                F.max("event_ts").alias("ended_ts"),
                *(metric.aggregate() for metric in visit_metrics),
            )
            days = [day for day in self._visits.partitions() if day >= first_day]
            self._visits.rewrite(
                self._merged(
                    union_by_name([self._visits.read(days), partial_visits]), batch_id
                ),
                days,
            )

    def _merged(self, partial_visits: DataFrame, batch_id: int) -> DataFrame:
        """Merge stored and new partial visits, skipping new rows for users whose visits already have this batch id."""
        user_window = Window.partitionBy("user_id")
        ordered_window = user_window.orderBy("started_ts", "ended_ts")
        previous_end_ts = F.max("ended_ts").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_visits.withColumn(
                "replayed",
                F.max(BATCH_ID_COLUMN).over(user_window).eqNullSafe(batch_id),
            )
            .filter(col(BATCH_ID_COLUMN).isNotNull() | ~col("replayed"))
            .withColumn(
                "after_pause",
                col("started_ts") > previous_end_ts + interval(self.IDLE_TIME),
            )
            .withColumn("visit", count_if("after_pause").over(ordered_window))
            .groupBy("user_id", "visit")
            .agg(
                F.min("started_ts").alias("started_ts"),
                F.max("ended_ts").alias("ended_ts"),
                *(F.sum(name).alias(name) for name in self._SUMS.names),
            )
            .withColumns(
                {"day": to_date("ended_ts"), BATCH_ID_COLUMN: lit(batch_id).cast(LONG)}
            )
        )

    def result(self) -> DataFrame:
        """Return all visits, including open ones."""
        return self._visits.read().drop("day", BATCH_ID_COLUMN)
