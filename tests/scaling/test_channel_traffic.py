"""Hourly traffic is aggregated without shuffling full hit rows."""

from datetime import timedelta

from pagetide.streaming.totals import ChannelTraffic
from tests.support import hit, collect_sorted_rows


def test_shuffles_only_duplicate_and_late_hits(
    spark, site, tmp_path, stored, noise, shuffled_bytes
):
    hits = [hit(delay=timedelta(2)), *(hit(city=noise()) for _ in range(1000))]
    job = ChannelTraffic(spark, str(tmp_path), site)
    batch_df = stored(hits + hits[:9])
    assert shuffled_bytes(lambda: job.process(batch_df, 0)) < 300_000
    assert collect_sorted_rows(
        job.result(), "hit_count", "page_views", "conversions"
    ) == [(1000, 1000, 0)]
    assert collect_sorted_rows(job.set_aside()) == collect_sorted_rows(stored(hits[:1]))
