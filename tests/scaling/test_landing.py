"""The landing job shuffles only duplicate or late hits."""

from datetime import timedelta

from pagetide.jobs.landing import HitStore
from tests.support import hit, collect_sorted_rows


def test_unique_on_time_hits_are_not_shuffled(
    spark, tmp_path, stored, noise, shuffled_bytes, any_piece_is_large
):
    hits = [hit(event_date=None), hit(delay=timedelta(3)), hit(received_ts=None)]
    hits += [hit(city=noise()) for _ in range(1000)]
    store = HitStore(spark, str(tmp_path))
    input_df = stored(hits + hits[:9])
    store.land(stored(hits[6:12]))
    assert shuffled_bytes(lambda: store.land(input_df)) < 300_000
    assert collect_sorted_rows(store.everything()) == collect_sorted_rows(stored(hits))
