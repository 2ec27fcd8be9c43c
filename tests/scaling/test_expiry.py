"""Erasing IDs rewrites daily partitions without shuffling their hits."""

from datetime import date, timedelta

from pagetide.jobs.landing import HitStore
from pagetide.jobs.retention import expire_inactive_users
from tests.support import hit, collect_sorted_rows


def test_partitions_are_rewritten_without_full_shuffle(
    spark, tmp_path, stored, noise, shuffled_bytes, any_piece_is_large
):
    hits = [
        hit(delay=timedelta(3)),
        *(hit(user_id=user_id, city=noise()) for user_id in range(1000)),
    ]
    store = HitStore(spark, str(tmp_path))
    store.land(stored(hits))
    assert (
        shuffled_bytes(lambda: expire_inactive_users(store, date(2025, 1, 1))) < 300_000
    )
    assert collect_sorted_rows(store.everything()) == collect_sorted_rows(
        stored([row | {"user_id": None, "session_id": None} for row in hits])
    )
