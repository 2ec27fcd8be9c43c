"""Merges and reads shuffle only retried hits."""

from datetime import timedelta

from pagetide.jobs.retried_hits import MergedHitStore
from tests.support import hit, collect_sorted_rows


def test_hits_without_retries_are_not_shuffled(
    spark, tmp_path, stored, noise, shuffled_bytes, any_piece_is_large
):
    hits = [hit(city=noise()) for _ in range(1500)]
    retries = [
        row | {"delivery_id": 1, "received_ts": row["received_ts"] + timedelta(2)}
        for row in hits[:5]
    ]
    store = MergedHitStore(spark, str(tmp_path))
    next_batch_df = stored(hits[500:] + retries, "hit_retries")
    actual = []
    store.merge(
        stored([row | {"city": None} for row in hits[:5]] + hits[5:500], "hit_retries")
    )

    def merge_and_read():
        store.merge(next_batch_df)
        actual.extend(collect_sorted_rows(store.read(), "event_id", "city", "restored"))

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert shuffled_bytes(merge_and_read) < 400_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert actual == [
        (row["event_id"], row["city"], index < 5) for index, row in enumerate(hits)
    ]
