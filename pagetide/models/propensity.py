"""Predicts from a session's first hit whether the session will convert."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from pagetide.functions.attribution import (
    SESSION_SCOPE,
    corrected_channel,
    corrected_medium,
    corrected_source,
)
from pagetide.functions.events import hit_sort_key
from pagetide.functions.times import start_of_day
from pagetide.functions.titles import stripped_title
from pagetide.functions.urls import strip_query_and_fragment
from pagetide.models.classifier import with_probability
from pagetide.operators.sessions import session_attributes
from pagetide.session import small_tasks
from pagetide.settings import Site
from pagetide.sources import scratch

NUM_HASH_FEATURES = 1 << 16

_FIRST_HIT_COLUMNS = (
    "device",
    "country",
    "page_title",
    "full_page_url",
    "page_referrer",
    *SESSION_SCOPE,
)


def _session_start_features(site: Site) -> dict[str, Column]:
    """Return the features available at session start. Values are hashed, so unseen ones need no special handling."""
    return {
        "device": col("device"),
        "country": col("country"),
        "channel": corrected_channel(site),
        "medium": corrected_medium(site),
        "source": corrected_source(site),
        "page": stripped_title(site),
        "section": substring_index(
            strip_query_and_fragment(col("full_page_url")), "/", 2
        ),
    }


def conversion_propensity(hits: DataFrame, site: Site, cutoff_date: date) -> DataFrame:
    """Return the conversion probability and actual outcome of sessions that started on or after `cutoff_date`.

    The model is trained only on earlier sessions.
    """
    feature_exprs = _session_start_features(site)
    session_attrs = session_attributes(
        hits, site, F.min(hit_sort_key(*_FIRST_HIT_COLUMNS)).alias("first_hit")
    )
    session_features = session_attrs.select(
        "session_id", "converted", "started_ts", "first_hit.*"
    ).select(
        "session_id",
        "converted",
        "started_ts",
        *(expr.alias(name) for name, expr in feature_exprs.items()),
    )
    # Keep tasks small: finding first hits sorts each task's entire input by session.
    with small_tasks(hits.sparkSession):
        sessions = scratch.save(session_features)
    hasher = FeatureHasher(
        inputCols=list(feature_exprs),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    features_df = hasher.transform(sessions)
    is_before_cutoff = col("started_ts") < start_of_day(cutoff_date)
    train_df = features_df.filter(is_before_cutoff).withColumn(
        "label", col("converted").cast("double")
    )
    scored = with_probability(
        features_df.filter(~is_before_cutoff), train_df, penalty=20
    )
    return scored.select("session_id", "converted", "probability")
