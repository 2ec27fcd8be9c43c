"""Test streaming jobs across micro-batch boundaries, restarts, batch replays and out-of-order files."""

import os
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from pagetide.plans import sql
from pagetide.sources import scratch
from pagetide.sources.dataset import Dataset
from pagetide.sources.partitioned import PartitionedTable
from pagetide.streaming.behaviour import UserVisits, ViewToGoal
from pagetide.streaming.corrected_hits import CorrectedHits
from pagetide.streaming.job import read_hit_stream
from pagetide.streaming.replay import replay
from pagetide.streaming.thresholds import MediaAlerts, PageDiscovery
from pagetide.streaming.totals import ChannelTraffic, PageMetrics, TrendingPages
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    MONDAY_NOON,
    assert_same_table,
    hit,
    collect_sorted_rows,
    run_duckdb_sql,
    stored_files,
    table,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
JOBS = {
    "stream_corrected_hits": (CorrectedHits, []),
    "stream_page_metrics": (PageMetrics, []),
    "stream_channel_traffic": (ChannelTraffic, []),
    "stream_trending_pages": (TrendingPages, []),
    "stream_view_to_goal": (ViewToGoal, []),
    "stream_user_visits": (UserVisits, []),
    "stream_media_alerts": (MediaAlerts, ["referral_sites"]),
    "stream_page_discovery": (PageDiscovery, ["dim_pages"]),
}


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return Dataset(spark, write_edge_case_tables(tmp_path_factory.mktemp("streams")))


def deliver(job, *hits):
    """Append hits to the job's input directory, process all available data, and return the result."""
    input_dir = f"{job.folder}/inbox"
    table(job.spark, "hits", hits).coalesce(1).write.parquet(input_dir, "append")
    job.catch_up(read_hit_stream(job.spark, input_dir))
    return job.result()


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql_with_unordered_files_and_replayed_batch(
    spark, awkward, folder, name
):
    job_cls, lookup_tables = JOBS[name]
    job = job_cls(spark, folder, awkward.site, *map(awkward.table, lookup_tables))
    batch_ids = []

    def process_second_batch_twice(batch_df, batch_id):
        for _ in range(2 if batch_id == 1 else 1):
            job_cls.process(job, batch_df, batch_id)
            batch_ids.append(batch_id)

    job.process = process_second_batch_twice
    result_df = replay(
        job,
        scratch.save(awkward.hits.repartition(4)),
        deliveries=1,
        max_bytes_per_batch=1,
    )
    expected = run_duckdb_sql(sql.statement(name), awkward.folder)
    assert batch_ids == [0, 1, 1, 2, 3]
    assert_same_table(result_df.select(*expected.column_names).toArrow(), expected)


def test_corrected_hits_deduplicates_across_batches(spark, site, folder):
    job = CorrectedHits(spark, folder, site)
    dated_hit = hit(session_source="t.co")
    undated_hit = hit(event_date=None)
    very_late_hit = hit(-400 * DAY, delay=401 * DAY)
    deliver(job, dated_hit, undated_hit)
    stored_df = deliver(job, dated_hit, undated_hit, very_late_hit)
    assert collect_sorted_rows(stored_df, "event_id", "channel", "quarantined") == [
        (dated_hit["event_id"], "Organic Social", False),
        (undated_hit["event_id"], "Direct", True),
        (very_late_hit["event_id"], "Direct", False),
    ]
    assert (Path(folder) / "store" / "event_date=2024-02-05").is_dir()


def test_file_arriving_a_month_late_is_processed(spark, site, folder):
    job = ChannelTraffic(spark, folder, site)
    first_hit = hit()
    input_dir = Path(folder) / "inbox"
    deliver(job, first_hit, hit(30 * DAY))
    processed_files = set(input_dir.glob("*.parquet"))
    table(spark, "hits", [first_hit, hit()]).coalesce(1).write.parquet(
        str(input_dir), "append"
    )
    for late_file in set(input_dir.glob("*.parquet")) - processed_files:
        os.utime(late_file, (0, late_file.stat().st_mtime - (30 * DAY).total_seconds()))
    job.catch_up(read_hit_stream(spark, str(input_dir)))
    assert collect_sorted_rows(job.result(), "hour_start", "hit_count") == [
        (MONDAY_NOON, 2),
        (MONDAY_NOON + 30 * DAY, 1),
    ]


def test_batch_replay_is_idempotent_after_post_write_failure(
    spark, site, folder, monkeypatch
):
    job = PageMetrics(spark, folder, site)
    first_hit = hit()
    original_process = PageMetrics.process

    def process_and_fail(*args):
        original_process(*args)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(PageMetrics, "process", process_and_fail)
        deliver(job, first_hit, hit(page_title="Calm", user_id=None))
    metrics_df = deliver(job, first_hit, hit(delay=9 * DAY)).drop("event_date")
    assert collect_sorted_rows(metrics_df) == [("Calm", 1, 0, None), ("Home", 2, 1, 20)]


def test_late_hit_rewrites_one_bucket_of_its_event_date(spark, site, folder):
    job = PageMetrics(spark, folder, site)
    metrics_dir = Path(folder) / "page_metrics"
    deliver(job, *(hit(page_title=f"Page {i}") for i in range(100)))
    files_before = set(metrics_dir.rglob("*.parquet"))
    deliver(job, hit(delay=9 * DAY))
    assert (
        len(files_before),
        len(files_before - set(metrics_dir.rglob("*.parquet"))),
    ) == (PageMetrics.BUCKETS, 1)


def test_clock_skew_does_not_drop_hits_within_allowed_lateness(spark, site, folder):
    job = ChannelTraffic(spark, folder, site)
    too_late_hit = hit(delay=DAY + timedelta(microseconds=1))
    deliver(job, hit(), hit(365 * DAY, delay=-365 * DAY))
    deliver(job, hit(delay=HOUR))
    hourly_df = deliver(job, hit(delay=DAY), too_late_hit, too_late_hit)
    assert collect_sorted_rows(hourly_df, "hour_start", "hit_count") == [
        (MONDAY_NOON, 3),
        (MONDAY_NOON + 365 * DAY, 1),
    ]
    assert collect_sorted_rows(job.set_aside(), "event_id") == [
        (too_late_hit["event_id"],)
    ]


def test_trending_windows_are_half_open_and_break_ties_by_ascending_title(
    spark, site, folder
):
    ignored = [
        hit(page_title=title) for title in (None, "(not set)", "Page not found")
    ] + [hit(delay=2 * DAY)]
    views = [hit(page_title=title) for title in "ZZEDCBA"] + [
        hit(-timedelta(microseconds=1), page_title="Y")
    ]
    expected_rankings = {-24: "Y", -18: "ZABCD", -12: "ZABCD", -6: "ZABCD", 0: "ZABCD"}
    assert collect_sorted_rows(
        deliver(TrendingPages(spark, folder, site), *ignored, *views, *views)
    ) == [
        (MONDAY_NOON + hours * HOUR, rank, title, 2 if title == "Z" else 1)
        for hours, titles in expected_rankings.items()
        for rank, title in enumerate(titles, 1)
    ]


def test_alert_is_emitted_once_in_batch_that_reaches_threshold(spark, site, folder):
    def make_referral_hit(session_id, delay_minutes):
        return hit(
            delay=delay_minutes * MINUTE,
            session_id=session_id,
            session_source="a.test",
            session_medium="referral",
        )

    outlets_df = table(
        spark, "referral_sites", [(name, "a.test") for name in (None, "B", "A")]
    )
    job = MediaAlerts(spark, folder, site, outlets_df)
    assert deliver(
        job,
        make_referral_hit("a", 1),
        make_referral_hit("a", 2),
        make_referral_hit("b", 3),
        make_referral_hit(None, 3),
    ).isEmpty()
    expected = [("Home", MONDAY_NOON.date(), "a.test", "A", MONDAY_NOON + 5 * MINUTE)]
    assert (
        collect_sorted_rows(
            deliver(
                job,
                make_referral_hit("d", 6),
                make_referral_hit("c", 7),
                make_referral_hit("c", 5),
                make_referral_hit("b", 4),
            )
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            deliver(job, *(make_referral_hit(session_id, 8) for session_id in "xyz"))
        )
        == expected
    )


def test_duplicates_do_not_count_toward_page_view_threshold(spark, site, folder):
    job = PageDiscovery(
        spark, folder, replace(site, min_page_views=2), table(spark, "dim_pages", [])
    )
    first_hit = hit()
    assert deliver(job, first_hit, first_hit).isEmpty()
    discovered_df = deliver(job, first_hit, hit(delay=DAY))
    assert collect_sorted_rows(discovered_df) == [
        ("Home - Example", "http://example.org/", MONDAY_NOON + DAY, True)
    ]


def test_discovery_retains_only_pending_pages_and_accesses_only_affected_buckets(
    spark, site, folder, monkeypatch
):
    job = PageDiscovery(
        spark, folder, replace(site, min_page_views=3), table(spark, "dim_pages", [])
    )
    deliver(
        job,
        *(hit(page_title=f"Page {i}") for i in range(200)),
        *(hit() for _ in range(50)),
    )
    files_before = stored_files(f"{folder}/members")
    buckets_read = []
    original_read = PartitionedTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedTable,
            "read",
            lambda self, partitions: buckets_read.append(partitions)
            or original_read(self, partitions),
        )
        job.process(
            table(spark, "hits", [hit(page_title="Page 7"), hit(page_title="Page 7")]),
            1,
        )
    files_after = stored_files(f"{folder}/members")
    assert (
        len(set().union(*buckets_read)),
        len(files_before.keys() - files_after.keys()),
        len(files_after),
    ) == (1, 1, len(files_before))

    assert collect_sorted_rows(job.result(), "raw_title") == [
        ("Home - Example",),
        ("Page 7",),
    ]
    pending_pages = collect_sorted_rows(
        spark.read.parquet(f"{folder}/members"), "raw_title"
    )
    assert pending_pages == sorted((f"Page {i}",) for i in range(200) if i != 7)


def test_discovery_emits_no_duplicates_when_batch_fails_after_output(
    spark, site, folder, monkeypatch
):
    def fail(*_):
        raise OSError("made-up failure")

    job = PageDiscovery(
        spark, folder, replace(site, min_page_views=2), table(spark, "dim_pages", [])
    )
    deliver(job, hit())
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(PartitionedTable, "rewrite", fail)
        deliver(job, hit(), hit(page_title="Next"))
    assert collect_sorted_rows(
        deliver(job, hit(), hit(page_title="Next")), "raw_title"
    ) == [("Home - Example",), ("Next",)]


def test_late_arriving_view_is_joined_to_its_goal(spark, site, folder):
    job = ViewToGoal(spark, folder, site)
    assert collect_sorted_rows(
        deliver(job, hit(event_name="emailFormSubmit")), "seconds_before"
    ) == [(None,)]
    late_views = [
        hit(minutes * MINUTE, delay=20 * HOUR) for minutes in (-31, -30, 0, 1)
    ]
    assert collect_sorted_rows(deliver(job, *late_views), "seconds_before") == [
        (0,),
        (1800,),
    ]


def test_late_hit_merges_two_open_visits(spark, site, folder):
    job = UserVisits(spark, folder, site)
    assert deliver(job, hit(user_id=None)).isEmpty()
    assert collect_sorted_rows(deliver(job, hit(), hit(HOUR)), "hit_count") == [
        (1,),
        (1,),
    ]
    deliver(job, hit(9 * DAY))
    visits_df = deliver(job, hit(30 * MINUTE, delay=DAY), hit(9 * DAY + MINUTE))
    assert collect_sorted_rows(
        visits_df, "started_ts", "ended_ts", "hit_count", "engagement_seconds"
    ) == [
        (MONDAY_NOON, MONDAY_NOON + HOUR, 3, 30),
        (MONDAY_NOON + 9 * DAY, MONDAY_NOON + 9 * DAY + MINUTE, 2, 20),
    ]
    assert spark.read.parquet(f"{folder}/visits").count() == 2
