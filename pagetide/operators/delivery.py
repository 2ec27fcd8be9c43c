"""Data quality metrics for hit ingestion: volume, late arrivals, duplicates and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from pagetide.functions.events import arrived_late
from pagetide.functions.titles import PLACEHOLDER_TITLES
from pagetide.operators import metrics
from pagetide.operators.reports import report


def delivery_summary(hits: DataFrame) -> DataFrame:
    """Summarize hits, users, engagement and late arrivals by event date and event name."""
    measures = [
        metrics.count("hit_count"),
        metrics.distinct("users", col("user_id")),
        metrics.engagement_seconds(),
        metrics.count("late_hits", arrived_late()),
    ]
    return report(hits, ["event_date", "event_name"], measures)


def delivery_faults(hits: DataFrame) -> DataFrame:
    """Count hits, duplicates and each data quality issue the reports must tolerate, by received date.

    A spike in one of these counts is usually the first sign of a broken tracker or collector.
    """
    quality_checks = {
        "undated_hits": col("event_date").isNull(),
        "late_hits": arrived_late(),
        "early_hits": col("received_ts") < col("event_ts"),
        "without_user": col("user_id").isNull(),
        "without_session": col("session_id").isNull(),
        "without_title": col("page_title").isNull()
        | col("page_title").isin(*PLACEHOLDER_TITLES),
        "negative_seconds": col("engagement_seconds") < 0,
    }
    received_date = col("received_ts").cast("date").alias("received_date")
    delivery_counts = hits.groupBy(
        "event_id",
        received_date,
        *(check.alias(name) for name, check in quality_checks.items()),
    ).count()
    return delivery_counts.groupBy("received_date").agg(
        count("*").alias("hit_count"),
        F.sum(col("count") - 1).alias("surplus_copies"),
        *(count_if(name).alias(name) for name in quality_checks),
    )
