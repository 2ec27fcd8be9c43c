"""Test the page catalog and traffic reports against hand-calculated results."""

from dataclasses import replace
from datetime import date

from pagetide.operators import pages, traffic
from pagetide.operators.site_reports import SiteReports
from pagetide.plans import stages
from pagetide.sources.dataset import Inputs
from pagetide.sources.schemas import ENGAGEMENT_REPORT
from tests.support import hit, collect_sorted_rows, snapshot, table, views, write_tables

HOME = snapshot("http://example.org/", "<title>Home - Example</title>")


def make_site_reports(spark, site, hits, snapshots=(HOME,), outlets=()):
    rows_by_table = {
        "hits": hits,
        "page_snapshots": snapshots,
        "referral_sites": outlets,
    }
    tables = (table(spark, name, rows) for name, rows in rows_by_table.items())
    return SiteReports(Inputs(*tables, replace(site, min_page_views=1)))


def test_eligible_pages_require_100_distinct_dated_views(spark, site):
    below_threshold_views = views(99, full_page_url="example.org/almost")
    hits = [
        *views(100),
        *below_threshold_views,
        below_threshold_views[0],
        hit(full_page_url="example.org/almost", event_date=None),
        *views(100, full_page_url="example.org/people/ada"),
        *views(100, full_page_url="other.test/"),
        *views(100, page_title="Page not found - Example"),
    ]
    expected = [("Home - Example", "http://example.org/", "Home", "example.org", 100)]
    assert (
        collect_sorted_rows(pages.eligible_pages(table(spark, "hits", hits), site))
        == expected
    )


def test_catalog_keeps_most_viewed_url_and_failed_fetches(spark, site):
    unfetched_page_hit = hit(page_title="Gone - Example", full_page_url="example.org/g")
    hits = [hit(), *views(2, full_page_url="example.org/b"), unfetched_page_hit]
    snapshots = [HOME, snapshot("http://example.org/b", HOME["html"])]
    assert collect_sorted_rows(
        make_site_reports(spark, site, hits, snapshots).catalog.rows
    ) == [
        ("Gone", "http://example.org/g", "example.org", 1, None, "", "", 5),
        ("Home - Example", "http://example.org/b", "example.org", 2, None, None, "", 5),
    ]


def test_views_are_allocated_evenly_across_active_channels_per_measure(spark, site):
    page_date_key = ("Home - Example", date(2024, 2, 5))
    channels = [
        ("Direct", 5, 1, 0),
        ("Email", 3, None, None),
        ("Organic Social", 2, 2, 1),
        ("Unassigned", 4, 1, 0),
        ("Referral", None, 7, 0),
    ]
    columns = ["page_title", "event_date", "channel", *traffic.MEASURE_TYPES]
    counts_df = spark.createDataFrame(
        [(*page_date_key, *row) for row in channels], columns
    )
    engagement_df = spark.createDataFrame(
        [(*page_date_key, 100, 8, 500)], ENGAGEMENT_REPORT
    )
    traffic_df = traffic.all_traffic(
        traffic.acquisition(counts_df, site), traffic.page_metrics(engagement_df, site)
    )
    assert collect_sorted_rows(
        traffic_df, "measure_type", "channel", "measure_count", "page_views"
    ) == [
        ("Downloads", "Direct", 1, 50),
        ("Downloads", "Organic Social", 2, 50),
        ("Form Submissions", "Organic Social", 1, 100),
        ("Sessions", "Direct", 5, 33.33),
        ("Sessions", "Email", 3, 33.33),
        ("Sessions", "Organic Social", 2, 33.33),
    ]
    assert set(
        collect_sorted_rows(traffic_df, "uid", "total_users", "engagement_duration")
    ) == {("Home_2024-02-05", 8, 62.5)}


def test_allocated_views_are_rounded_half_to_even(spark):
    input_df = spark.createDataFrame(
        [(1, 8), (3, 8), (1, 40), (3, 40)], "page_views long, channel_count long"
    )
    assert collect_sorted_rows(input_df.select(traffic.allocated_views())) == [
        (0.02,),
        (0.08,),
        (0.12,),
        (0.38,),
    ]


def test_sessions_are_counted_per_referrer_and_conversions_require_a_session(
    spark, site
):
    hits = [
        hit(),
        hit(page_referrer="https://example.org/"),
        hit(event_name="downloadThankYou"),
        hit(event_name="emailFormSubmit", conv_channel="Display"),
        hit(session_medium=None, conv_medium=None),
        hit(session_channel="Video"),
    ]
    acquisition_df = make_site_reports(spark, site, hits).acquisition()
    expected = [("Direct", 2, 1, 0), ("Video", 1, None, None), (None, 1, 0, 0)]
    assert (
        collect_sorted_rows(acquisition_df, "channel", *traffic.MEASURE_TYPES)
        == expected
    )


def test_geography_traffic_requires_five_views_per_region(spark, site):
    regions_df = make_site_reports(
        spark, site, [*views(5, region=None), *views(4)]
    ).geography_traffic()
    assert collect_sorted_rows(
        regions_df, "page_title", "region", "region_page_views"
    ) == [("Home", None, 5)]


def test_media_referrals_require_three_external_sessions_per_outlet(spark, site):
    def make_referral_hits(source, referrer, num_sessions):
        referral_fields = {
            "session_source": source,
            "session_medium": "referral",
            "page_referrer": referrer,
        }
        return [hit(session_id=f"s{i}", **referral_fields) for i in range(num_sessions)]

    hits = [
        *make_referral_hits("few.test", "https://few.test/", 2),
        *make_referral_hits("few.test", "https://example.org/", 5),
        *make_referral_hits("few.test", None, 5),
        *make_referral_hits("split.test", "https://split.test/", 2),
        *make_referral_hits("split.test", "http://example.org/", 1),
        *make_referral_hits("twice.test", "", 2),
        *make_referral_hits("unlisted.test", "", 5),
    ]
    outlets = [
        ("Few", "few.test"),
        ("Split", "split.test"),
        ("Twice", "twice.test"),
        ("Twice", "twice.test"),
    ]
    referrals_df = make_site_reports(
        spark, site, hits, outlets=outlets
    ).media_referrals()
    assert collect_sorted_rows(referrals_df, "media", "sessions") == [
        ("Split", 3),
        ("Twice", 4),
    ]


def test_channel_totals_group_by_normalized_title(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        hits=[
            hit(page_title=title, event_name="downloadThankYou")
            for title in ("A", "A - Example")
        ],
    )
    assert collect_sorted_rows(
        stages.agg_channel_sessions(spark, data_dir), "page_title", "sessions"
    ) == [("A", 2)]
    assert collect_sorted_rows(
        stages.agg_channel_conversions(spark, data_dir), "page_title", "downloads"
    ) == [("A", 2)]
