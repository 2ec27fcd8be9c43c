"""Tests that IDs past the retention period are erased from stored files and all other data is preserved."""

from datetime import date, timedelta

import pytest

from pagetide.jobs.landing import HitStore
from pagetide.jobs.retention import expire_inactive_users
from pagetide.jobs.retried_hits import MergedHitStore
from pagetide.operators import joins
from tests.support import hit, collect_sorted_rows, stored_files, table

MONDAY, DAY = date(2024, 2, 5), timedelta(days=1)
MIDNIGHT = timedelta(hours=-12)
JUST_BEFORE = timedelta(hours=-12, microseconds=-1)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_erases_ids_only_for_inactive_users(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    expired_hits = [
        hit(JUST_BEFORE, user_id=-1),
        hit(-9 * DAY, user_id=-1, event_date=None),
        hit(-DAY, user_id=None),
    ]
    unchanged_hits = [
        *(hit(offset, user_id=2) for offset in (-DAY, -30 * DAY, MIDNIGHT)),
        *(hit(-5 * DAY, user_id=3), hit(user_id=3, event_date=None)),
        *(hit(user_id=None), hit(-7 * DAY, user_id=None, session_id=None)),
    ]
    store = HitStore(spark, str(tmp_path))
    hits = table(spark, "hits", expired_hits * 2 + unchanged_hits)
    store.land(hits)
    files_before = stored_files(tmp_path)

    assert collect_sorted_rows(expire_inactive_users(store, MONDAY + 10 * DAY, 10)) == [
        (MONDAY - DAY, 2),
        (None, 1),
    ]
    files_after = stored_files(tmp_path)
    expected_df = table(
        spark,
        "hits",
        [{**row, "user_id": None, "session_id": None} for row in expired_hits]
        + unchanged_hits,
    )
    assert collect_sorted_rows(store.everything()) == collect_sorted_rows(expected_df)
    assert len(files_before.items() - files_after.items()) == 2
    assert spark.read.parquet(*map(str, files_after)).filter("user_id = -1").isEmpty()

    store.land(hits)
    assert (
        expire_inactive_users(store, MONDAY + 10 * DAY, 10).isEmpty()
        and stored_files(tmp_path) == files_after
    )


def test_erases_ids_from_merged_hits_but_preserves_arrival_times(spark, tmp_path):
    store = MergedHitStore(spark, str(tmp_path))
    original = hit()
    retry = {**original, "delivery_id": 1, "received_ts": original["received_ts"] + DAY}
    store.merge(table(spark, "hit_retries", [original, retry]))
    expire_inactive_users(store, MONDAY + 61 * DAY)
    assert collect_sorted_rows(
        store.read(), "user_id", "session_id", "last_received_ts"
    ) == [(None, None, retry["received_ts"])]


def test_id_restored_by_retry_is_also_erased_from_amendments(spark, tmp_path):
    store = MergedHitStore(spark, str(tmp_path))
    undated_hit = hit(user_id=None, event_date=None)
    recent_hits = [hit(50 * DAY, event_date=day) for day in [MONDAY, None] * 20]
    store.merge(table(spark, "hit_retries", [undated_hit, *recent_hits]))
    store.merge(
        table(
            spark,
            "hit_retries",
            [{**undated_hit, "delivery_id": 1, "user_id": -1, "event_date": MONDAY}],
        )
    )

    assert collect_sorted_rows(expire_inactive_users(store, MONDAY + 61 * DAY)) == [
        (MONDAY, 1)
    ]
    all_files_df = spark.read.schema("user_id long").parquet(
        *map(str, stored_files(tmp_path))
    )
    assert all_files_df.filter("user_id = -1").isEmpty() and store.read().count() == 41


def test_event_ids_are_deduplicated_per_feed(spark, tmp_path):
    store = HitStore(spark, str(tmp_path))
    store.land(
        *(table(spark, "hits", [hit(event_id=1, user_id=user)] * 2) for user in (1, 2))
    )
    assert collect_sorted_rows(store.everything(), "user_id") == [(1,), (2,)]
