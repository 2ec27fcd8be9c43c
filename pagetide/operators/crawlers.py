"""Flags sessions and users that behave like crawlers, and measures their impact on page metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, try_divide, when

from pagetide.functions.events import is_page_view
from pagetide.functions.times import seconds_between
from pagetide.functions.titles import stripped_title
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.operators.reports import deduplicate_hits
from pagetide.settings import Site
from pagetide.sources import scratch


@dataclass(frozen=True)
class CrawlerThresholds:
    """Thresholds that distinguish crawlers from highly active human users.

    Attributes:
        min_views: Minimum number of views before a session or user can be flagged.
        max_seconds_per_view: Engagement seconds per view below which a session or user is flagged as unengaged.
        max_seconds_between_views: Mean interval between views below which a session is flagged as too fast.
        min_flagged_share: Minimum fraction of a user's views in flagged sessions for the user to be flagged too.
    """

    min_views: int = 30
    max_seconds_per_view: float = 1.0
    max_seconds_between_views: float = 15.0
    min_flagged_share: float = 0.5


class CrawlerAudit:
    """Classifies all sessions and users once. A hit counts as automated if its session or its user is flagged."""

    def __init__(
        self,
        hits: DataFrame,
        site: Site,
        thresholds: CrawlerThresholds = CrawlerThresholds(),
    ):
        self._signs = thresholds
        seconds = greatest("engagement_seconds", lit(0)).cast("double").alias("seconds")
        activity = scratch.save(
            deduplicate_hits(
                hits,
                "session_id",
                "user_id",
                stripped_title(site),
                "event_ts",
                "event_name",
                seconds,
            )
            .groupBy("session_id", "user_id", "page_title")
            .agg(
                count_if(is_page_view()).alias("views"),
                F.sum("seconds").alias("seconds"),
                F.min("event_ts").alias("first_ts"),
                F.max("event_ts").alias("last_ts"),
            )
        )
        self._sessions = Lookup.of(self._assess_sessions(activity))
        activity = self._sessions.flag(activity, "session_id", "in_flagged_session")
        self._users = Lookup.of(self._assess_users(activity))
        self._activity = self._users.flag(activity, "user_id", "of_flagged_user")

    def _assess(
        self, activity: DataFrame, key: str, fallback_reason: Column
    ) -> DataFrame:
        views = F.sum("views")
        seconds_per_view = try_divide(F.sum("seconds"), F.sum("views"))
        reason = when(
            seconds_per_view < self._signs.max_seconds_per_view, "no_engagement"
        ).otherwise(fallback_reason)
        return (
            activity.filter(col(key).isNotNull())
            .groupBy(key)
            .agg(
                reason.alias("reason"),
                views.alias("page_views"),
                seconds_per_view.alias("seconds_per_view"),
            )
            .filter(
                col("reason").isNotNull() & (col("page_views") >= self._signs.min_views)
            )
        )

    def _assess_sessions(self, activity: DataFrame) -> DataFrame:
        mean_interval = try_divide(
            seconds_between(F.min("first_ts"), F.max("last_ts")), F.sum("views") - 1
        )
        return self._assess(
            activity,
            "session_id",
            when(mean_interval < self._signs.max_seconds_between_views, "too_fast"),
        )

    def _assess_users(self, activity: DataFrame) -> DataFrame:
        flagged_share = try_divide(
            F.sum(when(col("in_flagged_session"), col("views"))), F.sum("views")
        )
        return self._assess(
            activity,
            "user_id",
            when(flagged_share >= self._signs.min_flagged_share, "flagged_sessions"),
        )

    def sessions(self) -> DataFrame:
        """Return the flagged sessions with their reason, views and engagement per view."""
        return self._sessions.rows

    def users(self) -> DataFrame:
        """Return the flagged users with their reason, views and engagement per view."""
        return self._users.rows

    def page_inflation(self) -> DataFrame:
        """Return each page's views and engagement with and without automated hits.

        `view_inflation` is the ratio of automated to human views, or null if the page has no human views.
        """
        is_automated = col("in_flagged_session") | col("of_flagged_user")

        def sum_if(column: str, condition: Column) -> Column:
            return F.sum(when(condition, col(column)).otherwise(0))

        return self._activity.groupBy("page_title").agg(
            F.sum("views").alias("page_views"),
            try_divide(F.sum("seconds"), F.sum("views")).alias("seconds_per_view"),
            sum_if("views", is_automated).alias("automated_views"),
            sum_if("seconds", is_automated).alias("automated_seconds"),
            try_divide(
                sum_if("views", is_automated), sum_if("views", ~is_automated)
            ).alias("view_inflation"),
            try_divide(
                sum_if("seconds", ~is_automated), sum_if("views", ~is_automated)
            ).alias("human_seconds_per_view"),
        )

    def findings(self) -> DataFrame:
        """Union flagged users, flagged sessions and all pages into one table, with the row type in `subject`."""
        dfs_by_subject = {
            "user": self.users(),
            "session": self.sessions(),
            "page": self.page_inflation(),
        }
        combined = union_by_name(
            df.withColumn("subject", lit(subject))
            for subject, df in dfs_by_subject.items()
        )
        keys = ["subject", "user_id", "session_id", "page_title"]
        return combined.select(*keys, *combined.drop(*keys).columns)
