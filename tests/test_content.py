"""Tests for page, program and keyword reports against manually calculated results."""

from datetime import timedelta

from pagetide.jobs.title_history import TitleHistory
from pagetide.operators import content
from tests.support import MONDAY_NOON, hit, collect_sorted_rows, snapshot, table, views

DAY = timedelta(days=1)
MONDAY = MONDAY_NOON.date()


def make_daily_hits(counts, **fields):
    """Build page view hits from a mapping of day offset (relative to Monday) to view count."""
    return [
        view
        for day, count in counts.items()
        for view in views(count, after=day * DAY, **fields)
    ]


def test_engaged_views_require_at_least_ten_seconds(twice, site):
    hits_df = twice(
        *(hit(engagement_seconds=seconds) for seconds in (None, 9, 10)),
        hit(page_title="Home"),
        hit(event_name="scroll"),
    )
    assert collect_sorted_rows(content.engaged_views(hits_df, site)) == [
        ("Home", MONDAY, 4, 2, 0.5)
    ]


def test_goals_are_attributed_to_corrected_conversion_channel(twice, site):
    donations = [
        hit(event_name="donationComplete", conv_medium="outlook", user_id=user_id)
        for user_id in (1, 1, None)
    ]
    other_hits = [
        hit(event_name="eventRegistration", conv_medium=None),
        hit(event_name="emailFormSubmit", event_date=None),
        hit(),
    ]
    assert collect_sorted_rows(
        content.goal_conversions(twice(*donations, *other_hits), site)
    ) == [
        ("Home", MONDAY, "Email", "donationComplete", 3, 1),
        ("Home", MONDAY, None, "eventRegistration", 1, 1),
    ]


def test_percentiles_are_not_interpolated(twice, site):
    hits_df = twice(
        *(
            hit(engagement_seconds=seconds)
            for seconds in (None, -1, 0, 1, 1, 1, 2, 7, 7, 7, 8, 966)
        )
    )
    assert collect_sorted_rows(content.time_on_page(hits_df, site)) == [
        ("Home", 10, 100, 2, 8)
    ]


def test_spike_threshold_is_three_times_previous_seven_day_mean(twice, site):
    trends = collect_sorted_rows(
        content.page_trends(twice(*make_daily_hits({0: 28, 7: 12, 8: 9, 16: 10})), site)
    )
    assert [row[2:] for row in trends] == [
        (28, 28, 0, True),
        (12, 40, 4, True),
        (9, 49, 12 / 7, False),
        (10, 59, 0, True),
    ]


def test_peak_day_ties_resolve_to_earliest_date(twice, site):
    lifetime_df = content.content_lifetime(
        twice(*make_daily_hits({0: 1, 2: 4, 5: 4, 30: 1})), site
    )
    assert collect_sorted_rows(lifetime_df) == [
        ("Home", 10, MONDAY, MONDAY + 2 * DAY, 4, 2, 5)
    ]


def test_coverage_lift_compares_prior_week_with_week_starting_on_coverage_date(
    spark, twice, site
):
    coverage_hits = [
        hit(session_source=source, session_medium="referral")
        for source in ("b", "b", "a", "a", "unlisted")
    ]
    below_threshold_hits = views(
        2, page_title="Other", session_source="a", session_medium="referral"
    )
    outlets_df = table(spark, "referral_sites", [("A", "a"), ("A", "a"), ("B", "b")])
    lift_df = content.media_coverage_lift(
        twice(
            *coverage_hits,
            *below_threshold_hits,
            *make_daily_hits({-8: 1, -7: 2, 6: 1, 7: 1}),
        ),
        outlets_df,
        site,
    )
    assert collect_sorted_rows(lift_df) == [("Home", MONDAY, 4, "a", 2, 6, 3)]


def test_weekly_top_pages_include_previous_rank_outside_top_n(twice, site):
    hits_df = twice(
        *(hit(page_title=title) for title in "AABC"),
        *(hit(7 * DAY, page_title=title) for title in "DC"),
    )
    assert collect_sorted_rows(
        content.weekly_top_pages(hits_df, site, count=2).drop("channel")
    ) == [
        (MONDAY, 1, "A", 2, None),
        (MONDAY, 2, "B", 1, None),
        (MONDAY + 7 * DAY, 1, "C", 1, 3),
        (MONDAY + 7 * DAY, 2, "D", 1, None),
    ]


def test_program_and_keyword_reports_join_hits_by_url(spark, twice, site):
    def make_snapshot(path, keywords):
        return snapshot(
            f"http://{path}",
            f'<script>schema.org "articleSection":"Grid","keywords":[{keywords}]</script>'
            * 2,
        )

    snapshots_df = table(
        spark,
        "page_snapshots",
        [
            make_snapshot("a", '"report","wind"'),
            make_snapshot("b", '"report"'),
            make_snapshot("c", '"idle"'),
        ],
    )
    download = hit(full_page_url="b", user_id=2, event_name="downloadThankYou")
    hits_df = twice(
        hit(full_page_url="a"),
        hit(full_page_url="b"),
        download,
        hit(full_page_url="unfetched"),
    )
    assert collect_sorted_rows(
        content.program_performance(hits_df, snapshots_df, site)
    ) == [(MONDAY, "Grid", "Report", 2, 2, 2, 1, 15)]
    expected_keywords = [
        ("idle", 1, 0, 0, 0),
        ("report", 2, 2, 2, 1),
        ("wind", 1, 1, 1, 0),
    ]
    assert (
        collect_sorted_rows(content.keyword_performance(hits_df, snapshots_df, site))
        == expected_keywords
    )


def test_title_versions_span_date_gaps_and_merge_idempotently(
    spark, twice, site, tmp_path
):
    titles_by_day = {
        0: ["A", "B"],
        3: ["A - Example"],
        30: ["A"],
        31: ["B - Example", "B", "A"],
        40: ["A", "(not set)", "(not set)"],
    }
    hits_df = twice(
        *(
            hit(day * DAY, page_title=title)
            for day, titles in titles_by_day.items()
            for title in titles
        )
    )
    history = TitleHistory(spark, str(tmp_path), site)
    for batch_df in (
        hits_df.filter(hits_df.event_date < MONDAY + 9 * DAY),
        hits_df,
        hits_df,
    ):
        history.merge(batch_df)
    assert collect_sorted_rows(history.read().drop("page_url")) == [
        (1, "A", MONDAY, MONDAY + 31 * DAY),
        (2, "B", MONDAY + 31 * DAY, MONDAY + 40 * DAY),
        (3, "A", MONDAY + 40 * DAY, None),
    ]
