"""Views of already discovered pages are not shuffled."""

from dataclasses import replace

from pagetide.streaming.thresholds import PageDiscovery
from tests.support import hit, collect_sorted_rows, table, views


def test_discovered_pages_are_filtered_out_before_shuffle(
    spark, site, tmp_path, stored, noise, shuffled_bytes
):
    job = PageDiscovery(
        spark,
        str(tmp_path),
        replace(site, min_page_views=2),
        table(spark, "dim_pages", []),
    )
    titles = [noise() for _ in range(100)]
    job.process(stored([hit(page_title=title) for title in titles * 2]), 0)
    next_batch_df = stored(
        [hit(page_title=title) for title in titles * 10] + views(2, page_title="New")
    )
    assert shuffled_bytes(lambda: job.process(next_batch_df, 1)) < 100_000
    assert collect_sorted_rows(job.result(), "raw_title") == sorted(
        (title,) for title in [*titles, "New"]
    )
