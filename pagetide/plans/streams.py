"""Trial runs of the streaming jobs. Stored hits are replayed in arrival order, with a restart after every batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.attribution import UNPREFIXED_SCOPE
from pagetide.sources import scratch
from pagetide.sources.dataset import Dataset
from pagetide.streaming.behaviour import UserVisits, ViewToGoal
from pagetide.streaming.corrected_hits import CorrectedHits
from pagetide.streaming.job import StreamJob
from pagetide.streaming.replay import replay
from pagetide.streaming.thresholds import MediaAlerts, PageDiscovery
from pagetide.streaming.totals import ChannelTraffic, PageMetrics, TrendingPages


def _replay_job(
    job: type[StreamJob], dataset: Dataset, *static_dfs: DataFrame
) -> DataFrame:
    return replay(
        job(
            dataset.spark,
            scratch.new_path(dataset.spark, "stream"),
            dataset.site,
            *static_dfs,
        ),
        dataset.hits,
    )


def stream_corrected_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated hits with corrected attribution, including those the stream quarantined."""
    hits_df = _replay_job(CorrectedHits, Dataset(spark, data_dir))
    return hits_df.select(
        "event_id",
        "event_date",
        "event_name",
        "page_title",
        *UNPREFIXED_SCOPE,
        "quarantined",
    )


def stream_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily page views, users and engagement, updated incrementally as hits arrive."""
    return _replay_job(PageMetrics, Dataset(spark, data_dir))


def stream_channel_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly hits, views and conversions per corrected channel, dropping hits more than a day late."""
    return _replay_job(ChannelTraffic, Dataset(spark, data_dir))


def stream_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pages by views over a 24-hour window that slides every six hours."""
    return _replay_job(TrendingPages, Dataset(spark, data_dir))


def stream_media_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each listed source that referred three sessions to a page in a day."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(MediaAlerts, dataset, dataset.outlets)


def stream_page_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each page reached the view threshold and whether it is missing from the dimension."""
    dataset = Dataset(spark, data_dir)
    return _replay_job(PageDiscovery, dataset, dataset.pages)


def stream_view_to_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each conversion to the same user's page views in the preceding 30 minutes."""
    return _replay_job(ViewToGoal, Dataset(spark, data_dir))


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's hits into visits with a 30-minute inactivity timeout."""
    return _replay_job(UserVisits, Dataset(spark, data_dir))
