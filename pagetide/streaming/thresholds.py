"""One-time alerts emitted by the batch in which a count reaches its threshold: media referrals and new pages."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from pagetide.functions.attribution import REFERRAL
from pagetide.functions.events import has_event_date, is_page_view
from pagetide.functions.titles import stripped_title
from pagetide.functions.urls import page_url
from pagetide.operators.joins import Lookup
from pagetide.operators.ordering import top_n_per_group
from pagetide.operators.pages import is_site_page
from pagetide.settings import Site
from pagetide.sources import scratch
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.schemas import BOOLEAN, DATE, LONG, TEXT, TIMESTAMP, schema
from pagetide.streaming.job import StreamJob


class ThresholdJob(StreamJob):
    """Emits one alert per group, with `reached_ts` set to the arrival time of its `threshold`-th distinct member.

    The state holds only pending groups, so each has fewer than `threshold` members. A batch reads and rewrites only
    the state partitions in which a pending group gains a member, and is reduced to each group's earliest members
    before they are shuffled to one task. Alerts are never revised, even if earlier members are delivered afterwards.
    """

    # The schema of the grouping key, and the key column that partitions the state.
    GROUP: StructType
    DIVIDED_BY: str
    # The columns that `described` adds to an alert.
    DETAILS: StructType
    threshold: int

    @abstractmethod
    def members(self, hits: DataFrame) -> DataFrame:
        """Return the qualifying hits, with the `GROUP` columns, a string `member` column and `received_ts`."""

    @abstractmethod
    def described(self, alerts: DataFrame) -> DataFrame:
        """Enrich the groups that reached the threshold with the `DETAILS` columns."""

    @property
    def _waiting(self) -> PartitionedTable:
        table_schema = StructType(
            [*self.GROUP, *schema(member=TEXT, received_ts=TIMESTAMP)]
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/members", table_schema, self.DIVIDED_BY
        )

    @property
    def _announced(self) -> PartitionedTable:
        table_schema = StructType(
            [*self.GROUP, *schema(reached_ts=TIMESTAMP), *self.DETAILS]
        )
        return PartitionedTable(
            self.spark, f"{self.folder}/announced", table_schema, self.DIVIDED_BY
        )

    def process(self, hits: DataFrame, batch_id: int) -> None:
        """Write alerts before evicting their members from the state, so a replay finds each group in at least one table."""
        keys = self.GROUP.names
        batch_members = (
            self.members(hits)
            .dropna(subset=[*keys, "member"])
            .select(*self._waiting.schema.names)
        )
        with scratch.short_lived(self.spark):
            # Most hits belong to the few groups that have already alerted, so filter them out early.
            alerted_groups = Lookup.of(
                self._announced.read(
                    self._announced.partitions_of(batch_members)
                ).select(*keys)
            )
            affected_partitions = self._waiting.partitions_of(
                alerted_groups.attach(batch_members, *keys, how="left_anti")
            )
            if not affected_partitions:
                return
            pending_members = alerted_groups.attach(
                self._waiting.read(affected_partitions).unionByName(batch_members),
                *keys,
                how="left_anti",
            )
            ranked_members = scratch.save(self._earliest(pending_members))
            new_alerts = Lookup.of(
                ranked_members.filter(col("position") == self.threshold)
            )
            self._announced.append(
                self.described(
                    new_alerts.rows.withColumnRenamed("received_ts", "reached_ts")
                )
            )
            self._waiting.rewrite(
                new_alerts.select(*keys).attach(ranked_members, *keys, how="left_anti"),
                affected_partitions,
            )
        self._announced.compact(affected_partitions)

    def _earliest(self, members: DataFrame) -> DataFrame:
        """Return the first `threshold` distinct members of each group, ranked by arrival time.

        The sort key starts with a hash because titles with a common prefix are slow to sort.
        """
        keys = self.GROUP.names
        first_arrivals = members.groupBy(*keys, "member").agg(
            F.min("received_ts").alias("received_ts")
        )
        hashed = first_arrivals.withColumn("_hash", xxhash64(*keys))
        return top_n_per_group(
            hashed, ["_hash", *keys], ["received_ts", "member"], self.threshold
        ).drop("_hash")


class MediaAlerts(ThresholdJob):
    """Emits one alert when a page's daily referral sessions from a listed media outlet reach the site's minimum."""

    GROUP = schema(page_title=TEXT, event_date=DATE, source=TEXT)
    DIVIDED_BY = "event_date"
    DETAILS = schema(media=TEXT)

    def __init__(
        self, spark: SparkSession, folder: str, site: Site, outlets: DataFrame
    ):
        super().__init__(spark, folder, site)
        self.threshold = site.min_referral_sessions
        outlet_names = outlets.groupBy(col("session_source").alias("source")).agg(
            F.min("media").alias("media")
        )
        self._names = Lookup.of(outlet_names)

    def members(self, hits: DataFrame) -> DataFrame:
        referral_hits = hits.filter(col("session_medium") == REFERRAL).withColumns(
            {
                "page_title": stripped_title(self.site),
                "source": col("session_source"),
                "member": col("session_id"),
            }
        )
        return self._names.restrict(referral_hits, "source")

    def described(self, alerts: DataFrame) -> DataFrame:
        return self._names.attach(alerts, "source")

    def result(self) -> DataFrame:
        return self._announced.read().select(
            *self.GROUP.names, "media", col("reached_ts").alias("alert_ts")
        )


class PageDiscovery(ThresholdJob):
    """Emits each title and URL pair that reaches the site's view threshold, flagging pages missing from the dimension."""

    USED = (
        "event_id",
        "received_ts",
        "event_date",
        "event_name",
        "page_title",
        "full_page_url",
    )
    GROUP = schema(raw_title=TEXT, page_url=TEXT, bucket=LONG)
    DIVIDED_BY = "bucket"
    DETAILS = schema(is_new=BOOLEAN)
    # The bucket count must not change once a job has written state.
    BUCKETS = 32

    def __init__(
        self, spark: SparkSession, folder: str, site: Site, dimension: DataFrame
    ):
        super().__init__(spark, folder, site)
        self.threshold = site.min_page_views
        self._known = Lookup.of(dimension.select("page_title").distinct())

    def members(self, hits: DataFrame) -> DataFrame:
        """Return qualifying views, bucketed by page rather than by day because counts span the whole stream."""
        return hits.filter(
            is_page_view() & has_event_date() & is_site_page(self.site)
        ).select(
            col("page_title").alias("raw_title"),
            page_url(),
            pmod(xxhash64("page_title", "full_page_url"), lit(self.BUCKETS)).alias(
                "bucket"
            ),
            col("event_id").cast("string").alias("member"),
            "received_ts",
        )

    def described(self, alerts: DataFrame) -> DataFrame:
        flagged = self._known.flag(
            alerts.select("*", stripped_title(self.site, "raw_title")),
            "page_title",
            "known",
        )
        return flagged.withColumn("is_new", ~col("known"))

    def result(self) -> DataFrame:
        return self._announced.read().drop("bucket")
