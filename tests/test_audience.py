"""Tests for the audience and session reports against hand-computed results."""

from datetime import date, timedelta

from pagetide.operators import audience, sessions
from tests.support import MONDAY_NOON, hit, collect_sorted_rows

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)
MONDAY = MONDAY_NOON.date()


def test_monthly_views(twice):
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 29), None]
    hits_df = twice(
        *(hit(event_date=day) for day in days),
        hit(event_date=date(2024, 3, 1), event_name="scroll")
    )
    assert collect_sorted_rows(audience.monthly_views(hits_df)) == [
        ("202401", 1),
        ("202402", 2),
        ("202403", 0),
    ]


def test_city_traffic(twice):
    null_city_hit = hit(city=None, user_id=None, engagement_seconds=None)
    hits_df = twice(
        hit(),
        hit(engagement_seconds=-3),
        hit(user_id=2, event_name="scroll"),
        null_city_hit,
        hit(event_date=None),
    )
    assert collect_sorted_rows(audience.city_traffic(hits_df)) == [
        ("Northland", "Coast", "Port", "(direct)", 2, 2, 17),
        ("Northland", "Coast", None, "(direct)", 1, 0, 0),
    ]


def test_user_is_new_on_all_pages_on_first_non_null_date(twice, site):
    first_day_hits = [
        hit(),
        hit(page_title="Home"),
        hit(page_title=None),
        hit(user_id=None),
        hit(user_id=2, event_date=None),
    ]
    hits_df = twice(
        *first_day_hits, hit(DAY), hit(DAY, user_id=2), hit(DAY, page_title="Other")
    )
    assert collect_sorted_rows(audience.new_returning_users(hits_df, site)) == [
        ("Home", MONDAY, 1, 0, 1),
        ("Home", MONDAY + DAY, 1, 1, 2),
        ("Other", MONDAY + DAY, 0, 1, 1),
        (None, MONDAY, 1, 0, 1),
    ]


def test_sitewide_users_and_sessions_are_counted_per_period(twice, site):
    goal = hit(
        user_id=2,
        session_id="s2",
        event_name="donationComplete",
        engagement_seconds=None,
    )
    assert collect_sorted_rows(
        audience.sitewide_metrics(
            twice(hit(-DAY), hit(engagement_seconds=9), goal), site
        )
    ) == [
        ("day", MONDAY - DAY, 1, 1, 1, 1, 1, 0, 10, 0),
        ("day", MONDAY, 1, 0, 2, 2, 1, 1, 4.5, 1),
        ("month", date(2024, 2, 1), 2, 1, 2, 2, 2, 0, 9.5, 1),
        ("week", MONDAY - 7 * DAY, 1, 1, 1, 1, 1, 0, 10, 0),
        ("week", MONDAY, 1, 0, 2, 2, 1, 1, 4.5, 1),
    ]


def test_rollup_distinguishes_null_locations_from_subtotals(twice):
    hits_df = twice(
        hit(),
        hit(user_id=2),
        hit(region=None),
        hit(country=None, region=None, user_id=None),
    )
    assert collect_sorted_rows(
        audience.geography_rollup(hits_df).drop("year_month")
    ) == [
        ("country", "Northland", None, 3, 2, 3 / 4),
        ("country", None, None, 1, 0, 1 / 4),
        ("region", "Northland", "Coast", 2, 2, 2 / 3),
        ("region", "Northland", None, 1, 1, 1 / 3),
        ("region", None, None, 1, 0, 1),
        ("world", None, None, 4, 2, 1),
    ]


def test_cohorts_use_first_touch_channel(twice, site):
    hits_df = twice(
        hit(),
        hit(6 * DAY, user_id=2),
        hit(14 * DAY, session_source="t.co"),
        hit(-DAY, user_id=3, session_medium=None),
    )
    assert collect_sorted_rows(audience.retention_cohorts(hits_df, site)) == [
        (MONDAY - 7 * DAY, None, 0, 1, 1, 1),
        (MONDAY, "Direct", 0, 2, 2, 1),
        (MONDAY, "Direct", 2, 1, 2, 0.5),
    ]


def test_rolling_active_users_respects_window_boundaries(twice):
    hits_df = twice(hit(), *(hit(days * DAY, user_id=2) for days in (6, 7, 27, 28)))
    actual = collect_sorted_rows(
        audience.rolling_active_users(hits_df),
        "event_date",
        "users_1d",
        "users_7d",
        "users_28d",
        "stickiness",
    )
    assert [row[1:] for row in actual] == [
        (1, 1, 1, 1),
        (1, 2, 2, 0.5),
        (1, 1, 2, 0.5),
        (1, 1, 2, 0.5),
        (1, 1, 1, 1),
    ]


def test_session_uses_first_non_null_user_and_breaks_ties_by_event_id(twice, site):
    first_hit = hit(
        -MINUTE,
        user_id=None,
        event_name="scroll",
        device="mobile",
        session_source="t.co",
    )
    hits_df = twice(
        first_hit,
        hit(page_title="Z"),
        hit(page_title="A", user_id=2),
        hit(session_id=None),
    )
    assert collect_sorted_rows(sessions.session_summary(hits_df, site)) == [
        (
            "s1",
            1,
            MONDAY_NOON - MINUTE,
            MONDAY_NOON,
            "mobile",
            "Organic Social",
            "Z",
            "A",
            2,
            30,
            0,
        )
    ]


def test_bounce_requires_short_single_view_without_conversion(twice, site):
    converting_hits = [
        hit(session_id="c", engagement_seconds=0, event_name=name)
        for name in ("page_view", "emailFormSubmit")
    ]
    multi_view_hits = [hit(session_id="d", engagement_seconds=None) for _ in range(2)]
    hits_df = twice(
        hit(engagement_seconds=9),
        hit(session_id="b"),
        *converting_hits,
        *multi_view_hits,
        hit(session_id="e", event_name="scroll")
    )
    assert collect_sorted_rows(sessions.landing_page_performance(hits_df, site)) == [
        ("Home", "Direct", 4, 1, 1, 0.25, 0.25, 1.25)
    ]


def test_funnel_requires_steps_in_order(twice, site):
    event_names = {"v": "page_view", "s": "form_start", "f": "emailFormSubmit"}
    paths = ["vsf", "fsvsf", "vfs", "svf", "sf"]
    hits_df = twice(
        *(
            hit(session_id=path, event_name=event_names[step])
            for path in paths
            for step in path
        )
    )
    assert collect_sorted_rows(sessions.signup_funnel(hits_df, site)) == [
        ("Direct", "desktop", 5, 4, 3, 2, 2 / 3)
    ]


def test_page_transitions_skip_null_titles_and_cross_block_boundaries(
    twice, site, uncoalesced
):
    simultaneous_hits = [hit(page_title="A") for _ in range(100)]
    hits_df = twice(
        *simultaneous_hits,
        hit(MINUTE, page_title=None),
        hit(2 * MINUTE, page_title="B"),
        hit(session_id=None)
    )
    expected = [
        ("A", "A", 99, 0.99, 0),
        ("A", "B", 1, 0.01, 120),
        ("B", None, 1, 1, None),
    ]
    assert collect_sorted_rows(sessions.page_transitions(hits_df, site)) == expected
