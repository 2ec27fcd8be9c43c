"""Clusters users by page views, sessions, engagement time and conversions."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

from pagetide.models.clustering import with_cluster
from pagetide.operators import metrics
from pagetide.operators.metrics import Metric
from pagetide.operators.reports import report
from pagetide.session import small_tasks
from pagetide.settings import Site
from pagetide.sources import scratch

ACTIVITY_FEATURES = ("page_views", "sessions", "engagement_seconds", "conversions")


def user_activity_features(hits: DataFrame, site: Site) -> DataFrame:
    """Aggregate page views, sessions, positive engagement seconds and conversions for each known user."""
    engagement = Metric("engagement_seconds", greatest("engagement_seconds", lit(0)))
    report_metrics = [
        metrics.page_views(),
        metrics.sessions(),
        engagement,
        metrics.conversions(site),
    ]
    return report(
        hits.filter(F.col("user_id").isNotNull()), ["user_id"], report_metrics
    )


def audience_segments(hits: DataFrame, site: Site, num_segments: int = 5) -> DataFrame:
    """Return each user's activity features and `segment`. Segments are numbered from least to most active.

    Features are log-transformed and standardised so that no feature's scale or single heavy user dominates.
    """
    # Keep tasks small: deduplication holds an entry for nearly every hit that a task reads.
    with small_tasks(hits.sparkSession):
        users = scratch.save(user_activity_features(hits, site))
    log_features = [log1p(name) for name in ACTIVITY_FEATURES]
    moments = users.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = users.withColumn("features", array_to_vector(array(*scaled)))
    return with_cluster(features_df, num_segments, "segment").drop("features")
