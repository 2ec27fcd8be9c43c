"""Page metrics shuffle each title once per user rather than once per hit."""

from pagetide.streaming.totals import PageMetrics
from tests.support import hit, collect_sorted_rows


def test_hits_are_aggregated_before_shuffle(
    spark, site, tmp_path, stored, noise, shuffled_bytes
):
    titles = sorted(noise() for _ in range(50))
    hits = [hit(page_title=title) for title in titles * 60]
    job = PageMetrics(spark, str(tmp_path), site)
    batch_df = stored(hits + hits[:9])
    assert shuffled_bytes(lambda: job.process(batch_df, 0)) < 1_500_000
    assert collect_sorted_rows(
        job.result(), "page_title", "page_views", "total_users"
    ) == [(title, 60, 1) for title in titles]
