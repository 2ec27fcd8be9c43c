"""Partial aggregates of hits for the traffic reports, computed per report or once for all reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from pagetide.functions.attribution import (
    CONVERSION_SCOPE,
    REFERRAL,
    SESSION_SCOPE,
    SOCIAL,
    corrected_channel,
    corrected_medium,
    corrected_source,
)
from pagetide.functions.events import is_page_view
from pagetide.functions.text import any_of
from pagetide.functions.titles import stripped_title
from pagetide.operators import metrics, traffic
from pagetide.operators.joins import BROADCAST_BYTES, Lookup, union_by_name
from pagetide.operators.reports import (
    PAGE_DAY,
    SESSION_ORIGIN,
    has_duplicate_flag,
    hit_dedup_key,
    sum_by,
)
from pagetide.session import run_concurrently
from pagetide.settings import Site
from pagetide.sources import scratch


@dataclass(frozen=True)
class PartialAggregates:
    """Additive aggregates for each report by raw title and day, restricted to the `page_title` values in `titles`.

    Each aggregate scans the hits independently and reads only the data it needs, which suits a single report.
    """

    hits: DataFrame
    site: Site
    titles: Lookup

    def listed(self, df: DataFrame) -> DataFrame:
        """Filter to `titles`. Spark pushes a broadcast join down to the scan; otherwise hits are aggregated first."""
        return self.titles.restrict(df, "page_title")

    def engagement(self) -> DataFrame:
        """Return views, users and engagement seconds, with one row per title and day."""
        return self.listed(traffic.engagement_report(self.hits))

    def channels(self) -> DataFrame:
        """Return sessions, downloads and form submissions by corrected channel."""
        return self.listed(traffic.channel_partials(self.hits, self.site))

    def channels_by_page_day(self) -> DataFrame:
        """Return `channels`, partitioned by stripped title and day only if already aggregated enough to avoid skew."""
        return self.channels()

    def social(self) -> DataFrame:
        """Return social sessions and views by corrected source."""
        return self.listed(traffic.social_partials(self.hits, self.site))

    def regions(self) -> DataFrame:
        """Return views by region and country."""
        return self.listed(traffic.region_partials(self.hits))

    def referrals(self) -> DataFrame:
        """Return referral sessions by source and referrer."""
        return self.listed(traffic.referral_report(self.hits))

    def shared_by_channel(self) -> PartialAggregates:
        """Return equivalent aggregates with engagement and conversions materialized in one scan and deduplication."""
        sessions = sum_by(
            traffic.session_partials(self.hits, self.site),
            [*PAGE_DAY, "channel"],
            "sessions",
        )
        aggregates = sessions.withColumn("apart", lit(False)), count_activity(
            self.hits, self.site
        )
        return _ChannelSharedAggregates(
            self.hits, self.site, self.titles, *self._saved(*aggregates)
        )

    def shared(self) -> PartialAggregates:
        """Return equivalent aggregates, all materialized from a total of two scans."""
        geo_cols = {name: col(name) for name in ("region", "country")}
        aggregate_activity = partial(
            count_activity, social=_social_origin(self.site), **geo_cols
        )
        return _SharedAggregates(
            self.hits,
            self.site,
            self.titles,
            *self._counted(count_sessions, aggregate_activity),
        )

    def _counted(
        self, *agg_funcs: Callable[[DataFrame, Site], DataFrame]
    ) -> Iterable[DataFrame]:
        """Materialize each aggregation, encoding titles as integer IDs if the ID lookup can be broadcast.

        The encoding reduces shuffle size, since a title makes up half of each shuffled row.
        """
        titles = self.titles.rows.select("page_title").distinct()
        title_ids = Lookup.of(
            titles.withColumn("_number", monotonically_increasing_id())
        )
        if title_ids.size_bytes > BROADCAST_BYTES:
            return self._saved(
                *(agg_func(self.hits, self.site) for agg_func in agg_funcs)
            )
        encoded_hits = title_ids.attach(self.hits, "page_title").withColumn(
            "page_title", col("_number")
        )

        def aggregate_and_save(
            agg_func: Callable[[DataFrame, Site], DataFrame],
        ) -> DataFrame:
            aggregated = agg_func(encoded_hits, self.site).withColumnRenamed(
                "page_title", "_number"
            )
            return scratch.save(title_ids.attach(aggregated, "_number").drop("_number"))

        return run_concurrently(
            self.hits.sparkSession, aggregate_and_save, agg_funcs
        ).values()

    def _saved(self, *aggregates: DataFrame) -> Iterable[DataFrame]:
        return run_concurrently(
            self.hits.sparkSession, lambda df: scratch.save(self.listed(df)), aggregates
        ).values()


@dataclass(frozen=True)
class _ChannelSharedAggregates(PartialAggregates):
    sessions: DataFrame
    activity: DataFrame

    def engagement(self) -> DataFrame:
        return sum_by(
            self.activity, PAGE_DAY, "page_views", "total_users", "engagement_seconds"
        )

    def channels(self) -> DataFrame:
        sessions = self.sessions.filter(~col("apart")).select(
            *PAGE_DAY, "channel", "sessions"
        )
        conversion_filter = ~col("apart") & lit(
            bool(self.site.download_goal or self.site.form_goal)
        )
        conversions = self.activity.filter(conversion_filter).select(
            *PAGE_DAY, "channel", "downloads", "form_submissions"
        )
        return union_by_name([sessions, conversions])

    def channels_by_page_day(self) -> DataFrame:
        return self.channels().repartition(stripped_title(self.site), "event_date")

    def shared_by_channel(self) -> PartialAggregates:
        return self


class _SharedAggregates(_ChannelSharedAggregates):
    def social(self) -> DataFrame:
        social_df = union_by_name([self.sessions, self.activity]).filter(
            col("social").isNotNull()
        )
        return social_df.select(
            *PAGE_DAY,
            "social.source",
            "sessions",
            zeroifnull("page_views").alias("page_views"),
        )

    def regions(self) -> DataFrame:
        view_counts = self.activity.filter(col("page_views") > 0)
        return view_counts.select(
            *PAGE_DAY, "region", "country", col("page_views").alias("region_page_views")
        )

    def referrals(self) -> DataFrame:
        return self.sessions.filter("apart").select(
            *PAGE_DAY, SESSION_SCOPE.source, "page_referrer", "sessions"
        )

    def shared(self) -> PartialAggregates:
        return self


def count_sessions(hits: DataFrame, site: Site) -> DataFrame:
    """Count sessions by corrected channel and social source.

    Referrals are also counted at a separate grain without a channel, in rows where `apart` is true.
    """
    expanded = _expand_to_two_grains(
        hits.select(*SESSION_ORIGIN, "session_id"),
        col(SESSION_SCOPE.medium) == REFERRAL,
    )
    deduplicated = _mask_columns_by_grain(
        expanded, only_together=[SESSION_SCOPE.channel], only_apart=[]
    ).distinct()
    attributed = deduplicated.withColumns(
        {"channel": corrected_channel(site), "social": _social_origin(site)}
    )
    masked = _mask_columns_by_grain(
        attributed,
        ["channel", "social"],
        only_apart=[SESSION_SCOPE.source, "page_referrer"],
    )
    group_cols = [
        *PAGE_DAY,
        "apart",
        "channel",
        "social",
        SESSION_SCOPE.source,
        "page_referrer",
    ]
    return masked.groupBy(*group_cols).agg(count("session_id").alias("sessions"))


def count_activity(hits: DataFrame, site: Site, **view_labels: Column) -> DataFrame:
    """Sum hit metrics by attributed channel, and views also by `view_labels`. Users are counted in the `apart` rows.

    A single shuffle deduplicates both hits and users. Hits that are flagged as unique bypass it.
    """
    goals = [metrics.downloads(site), metrics.form_submissions(site)]
    measures = {
        metric.name: metric.value
        for metric in [metrics.page_views(), metrics.engagement_seconds(), *goals]
    }
    dimensions = {
        name: when(is_page_view(), label) for name, label in view_labels.items()
    }
    dimensions["channel"] = corrected_channel(site, CONVERSION_SCOPE)
    dedup_key = when(
        any_of(measure != 0 for measure in measures.values()), hit_dedup_key(hits)
    )
    # Add these columns after the explode so they aren't evaluated for rows where they are masked to null.
    derived_cols = {**dimensions, **measures, "hit": dedup_key}
    expanded = _expand_to_two_grains(hits, col("user_id").isNotNull()).withColumns(
        derived_cols
    )
    masked = _mask_columns_by_grain(expanded, list(derived_cols), ["user_id"])
    keys = [*PAGE_DAY, "apart", *derived_cols, "user_id"]
    is_unique = ~col("apart") & hit_dedup_key(hits).isNull()
    if has_duplicate_flag(hits):
        row_counts = (
            masked.filter(~is_unique)
            .groupBy(*keys)
            .count()
            .union(masked.filter(is_unique).select(*keys, lit(1)))
        )
    else:
        row_counts = masked.groupBy(*keys).count()
    # Duplicates share a `hit` key and count once. Rows with a null key are unique or add nothing to the sums.
    weight = when(col("hit").isNull(), col("count")).otherwise(1)
    return row_counts.groupBy(*PAGE_DAY, "apart", *dimensions).agg(
        *(F.sum(col(name) * weight).alias(name) for name in measures),
        count("user_id").alias("total_users"),
    )


def _social_origin(site: Site) -> Column:
    """Return a struct with the corrected `source` (which may be null) for social traffic, and null otherwise."""
    return when(corrected_medium(site) == SOCIAL, struct(corrected_source(site)))


def _expand_to_two_grains(df: DataFrame, condition: Column) -> DataFrame:
    """Add a copy, flagged `apart`, of each row matching `condition`, so one scan can aggregate at two grains."""
    return df.withColumn(
        "apart", explode(when(condition, lit([False, True])).otherwise(lit([False])))
    )


def _mask_columns_by_grain(
    df: DataFrame, only_together: list[str], only_apart: list[str]
) -> DataFrame:
    """Null out the `only_together` columns where `apart` is true, and the `only_apart` columns where it is false."""
    grain_conditions = {
        **dict.fromkeys(only_together, ~col("apart")),
        **dict.fromkeys(only_apart, col("apart")),
    }
    return df.withColumns(
        {
            name: when(condition, col(name))
            for name, condition in grain_conditions.items()
        }
    )
