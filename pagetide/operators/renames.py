"""Tracks a URL's traffic across title changes, which would otherwise split it in reports keyed by title."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from pagetide.functions.events import has_event_date
from pagetide.functions.urls import page_url
from pagetide.operators import metrics
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.operators.reports import report


def as_of_join(
    daily_df: DataFrame, versions: DataFrame, key: str, date_col: str = "event_date"
) -> DataFrame:
    """Left-join each row of `daily_df` to the single version of its key that was valid on that date.

    A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive, open-ended if null), or until the next
    version starts if that is earlier. Null keys and dates never match.

    Rows and versions are sorted into one timeline per key and the latest version is forward-filled, so each row is
    compared with at most one version. Aggregate events by day first, so that the number of days bounds each window
    partition even for hot keys.
    """
    version_struct = struct(*(name for name in versions.columns if name != key)).alias(
        "_begins"
    )
    version_starts = versions.select(
        key, col("valid_from").alias(date_col), version_struct
    ).dropna(subset=[key, date_col])
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, asc_nulls_last("_begins"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = union_by_name([daily_df, version_starts]).withColumn(
        "_latest", last("_begins", ignorenulls=True).over(window)
    )
    is_expired = coalesce(col("_latest.valid_to") <= col(date_col), lit(False))
    matched = timeline.filter(isnull("_begins")).withColumn(
        "_valid", when(~is_expired, col("_latest"))
    )
    return matched.select(*daily_df.columns, "_valid.*")


def stable_page_identities(history: DataFrame, page_dim: DataFrame) -> DataFrame:
    """Return each URL in the title history with its `current_title` and a `page_id` that is stable across renames.

    The id is the smallest one for the URL's earliest title found in `page_dim`, or null if none of its titles match.
    """
    page_ids = Lookup.of(
        page_dim.groupBy("page_title").agg(F.min("page_id").alias("page_id"))
    )
    matched_version = when(col("page_id").isNotNull(), col("version"))
    return (
        page_ids.attach(history, "page_title", how="left")
        .groupBy("page_url")
        .agg(max_by("page_title", "version"), min_by("page_id", matched_version))
        .toDF("page_url", "current_title", "page_id")
    )


def traffic_across_renames(
    hits: DataFrame, history: DataFrame, page_dim: DataFrame
) -> DataFrame:
    """Count daily views and users for each URL in the history, with that day's title and the URL's stable identity.

    Hits count regardless of their tracked title. Days before a URL's first version have a null version and title.
    """
    daily_df = report(
        hits.filter(has_event_date()),
        [page_url(), "event_date"],
        [metrics.page_views(), metrics.total_users()],
    )
    enriched = as_of_join(daily_df, history, "page_url").join(
        stable_page_identities(history, page_dim), "page_url"
    )
    return enriched.select(
        "page_url",
        "event_date",
        "version",
        "page_title",
        "current_title",
        "page_id",
        "page_views",
        "total_users",
    )
