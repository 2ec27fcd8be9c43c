"""Dashboard aggregates over the star schema, using the fact tables as stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from pagetide.functions.times import year_month
from pagetide.operators.ordering import top_value_by
from pagetide.operators.reports import sum_by
from pagetide.operators.traffic import MEASURE_TYPES


def _sum_for_measure(measure: str, column: str = "measure_count") -> Column:
    """Sum a `traffic_all` column over the rows of one measure type, defaulting to 0."""
    return coalesce(
        F.sum(when(col("measure_type") == MEASURE_TYPES[measure], col(column))),
        lit(0.0),
    )


def channel_dashboard(page_dim: DataFrame, traffic_all: DataFrame) -> DataFrame:
    """Return monthly sessions, conversions and views by content type and channel.

    Views are repeated for every measure type, so only the session rows are summed to avoid double counting.
    """
    by_page = traffic_all.groupBy("page_id", year_month(), "channel").agg(
        *(_sum_for_measure(measure).alias(measure) for measure in MEASURE_TYPES),
        _sum_for_measure("sessions", "page_views").alias("page_views"),
    )
    display_type = when(col("page_type") != "", col("page_type")).otherwise("Other")
    page_types = page_dim.select("page_id", display_type.alias("type"))
    keys = [
        "year_month",
        coalesce("type", lit("Unknown")).alias("page_type"),
        "channel",
    ]
    totals = sum_by(
        by_page.join(page_types, "page_id", "left"), keys, *MEASURE_TYPES, "page_views"
    )
    conversions = col("downloads") + col("form_submissions")
    return totals.withColumn("conversion_rate", try_divide(conversions, "sessions"))


def _total_and_top_label(
    fact: DataFrame, measure: str, label: str, total_alias: str, top_alias: str
) -> DataFrame:
    by_label = sum_by(fact, ["page_id", label], measure)
    return by_label.groupBy("page_id").agg(
        F.sum(measure).alias(total_alias), top_value_by(label, measure).alias(top_alias)
    )


def page_scorecard(page_dim: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per page with totals from all four fact tables and its top social source, country and outlet."""
    summaries = [
        facts["traffic_all"]
        .groupBy("page_id")
        .agg(
            *(_sum_for_measure(name).alias(name) for name in ("sessions", "downloads"))
        ),
        _total_and_top_label(
            facts["traffic_social"],
            "sessions",
            "source",
            "social_sessions",
            "top_social_source",
        ),
        _total_and_top_label(
            facts["traffic_geography"],
            "region_page_views",
            "country",
            "region_page_views",
            "top_country",
        ),
        _total_and_top_label(
            facts["referrals_media"], "sessions", "media", "media_sessions", "top_media"
        ),
    ]
    scorecard = page_dim.select("page_id", "page_title")
    for summary in summaries:
        scorecard = scorecard.join(summary, "page_id", "left")
    total_cols = [
        "sessions",
        "downloads",
        "social_sessions",
        "region_page_views",
        "media_sessions",
    ]
    top_label_cols = ["top_social_source", "top_country", "top_media"]
    return scorecard.fillna(0, total_cols).select(
        "page_id", "page_title", *total_cols, *top_label_cols
    )
