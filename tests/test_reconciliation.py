"""Tests for the feed, report and warehouse data quality checks and the dashboards, using hand-computed results."""

from dataclasses import replace
from datetime import timedelta

from pagetide.operators import dashboards, delivery, reconciliation, upkeep
from pagetide.settings import configured_sites
from pagetide.sources import schemas
from tests.support import MONDAY_NOON, hit, collect_sorted_rows, snapshot, table, views

DAY = timedelta(days=1)
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    MONDAY_NOON.date() + offset * DAY for offset in range(5)
)


def make_facts(spark, **rows):
    return {name: table(spark, name, rows.get(name, [])) for name in schemas.FACTS}


def test_delivery_faults(spark):
    valid_hit = hit()
    invalid_hit = hit(
        event_date=None, user_id=None, page_title="(not set)", engagement_seconds=-1
    )
    hits = [
        valid_hit,
        valid_hit,
        valid_hit,
        invalid_hit,
        hit(-DAY, delay=DAY),
        hit(delay=-DAY / 24, session_id=None, page_title=None),
    ]
    assert collect_sorted_rows(
        delivery.delivery_faults(table(spark, "hits", hits))
    ) == [(MONDAY, 4, 2, 1, 1, 1, 1, 1, 2, 1)]


def test_attribution_shift(twice, site):
    social_hits = [
        hit(session_source="t.co", page_referrer=referrer)
        for referrer in ("a", "b", "c")
    ]
    hits = twice(hit(), hit(), *social_hits, hit(session_channel=None, session_id=None))
    expected = [
        ("Direct", "Direct", 1, 2, 0.25),
        ("Direct", "Organic Social", 3, 3, 0.75),
        (None, None, 0, 1, None),
    ]
    assert collect_sorted_rows(reconciliation.attribution_shift(hits, site)) == expected


def test_compares_custom_rules_with_defaults(spark, twice):
    source_medium_pairs = [
        ("a", None),
        ("b", "transfer"),
        ("c", "Email"),
        ("facebook.com", "cpc"),
        ("lnkd.in", "cpc"),
        ("t.co", "cpc"),
    ]
    hits = twice(
        *(
            hit(session_source=source, session_medium=medium)
            for source, medium in source_medium_pairs
        )
    )
    changes_df = reconciliation.rule_changes(
        hits, configured_sites(spark, "example_own_rules.toml")[0]
    )
    assert [row[3:] for row in collect_sorted_rows(changes_df)] == [
        ("a", None, None, 1, 1, 0),
        ("b", "transfer", "Direct", 1, 1, 1),
        ("c", "email", "Email", 1, 1, 1),
        ("paid-network", "cpc", "Direct", 1, 1, 1),
        ("linkedin", "social", "Professional", 1, 1, 1),
        ("twitter", "social", "Organic Social", 1, 1, 0),
    ]


def test_lost_conversions(twice, site):
    channels = ["Direct", "Paid", "Unassigned", None]
    hits = twice(
        *(
            hit(event_name="downloadThankYou", conv_channel=channel)
            for channel in channels
        )
    )
    assert collect_sorted_rows(
        reconciliation.lost_conversions(hits, site).drop("event_date")
    ) == [
        ("Direct", "kept", 1, 0),
        ("Paid", "no_session", 1, 0),
        ("Unassigned", "unassigned", 1, 0),
        (None, "unassigned", 1, 0),
    ]


def test_reports_first_matching_coverage_outcome_and_title_mismatches(
    spark, twice, site
):
    pages_by_outcome = {
        "reported": ("Home - Example", "example.org/", 2),
        "other_site": (None, "other.test/people", 1),
        "people": (None, "example.org/people/ada", 1),
        "no_title": ("(not set)", "example.org/x", 1),
        "few_views": ("Rare", "example.org/renamed", 1),
        "fetch_failed": ("Lost - Example", "example.org/lost", 2),
        "title_differs": ("Old", "example.org/renamed", 2),
    }
    hits = twice(
        *(
            view
            for title, url, count in pages_by_outcome.values()
            for view in views(count, page_title=title, full_page_url=url)
        )
    )
    titles = {"": "Home - Example", "renamed": "New"}
    snapshot_rows = [
        snapshot(f"http://example.org/{path}", f"<title>{title}</title>")
        for path, title in titles.items()
    ]
    snapshots = table(spark, "page_snapshots", snapshot_rows)

    coverage_df = reconciliation.traffic_coverage(
        hits, snapshots, replace(site, min_page_views=2)
    )
    assert collect_sorted_rows(coverage_df) == sorted(
        (MONDAY, outcome, count, count / 10)
        for outcome, (*_, count) in pages_by_outcome.items()
    )
    assert collect_sorted_rows(reconciliation.title_mismatches(hits, snapshots)) == [
        ("http://example.org/renamed", "New", 3, 3, "Old"),
    ]


def test_referral_categories(spark, twice, site):
    referrers = [
        None,
        "",
        "https://www.example.org/a",
        "https://t.co/a",
        "http://NEWS.test:80/",
        "https://else.test/",
    ]
    hits = twice(
        *(hit(page_referrer=url) for url in referrers),
        hit(page_referrer="https://find.test", session_medium="organic"),
    )
    referral_sites = table(
        spark,
        "referral_sites",
        [("N", " News.test", media_type) for media_type in ("", "Radio", "Daily")]
        + [("T", "t.co")],
    )
    assert collect_sorted_rows(
        reconciliation.referral_categories(hits, referral_sites, site).drop(
            "event_date"
        )
    ) == [
        ("media", "Daily", 1),
        ("none", None, 2),
        *((category, None, 1) for category in ("other", "own", "search", "social")),
    ]


def test_unlisted_referrers(spark, twice, site):
    sources = ["listed.test", "Listed.test ", "new.test", "example.org", "t.co", None]
    next_day_hit = hit(
        DAY,
        session_source="new.test",
        session_medium="referral",
        session_id="s2",
        event_name="scroll",
    )
    hits = twice(
        *(hit(session_source=source, session_medium="referral") for source in sources),
        next_day_hit,
    )
    unlisted_df = reconciliation.unlisted_referrers(
        hits, table(spark, "referral_sites", [("L", "listed.test")]), site
    )
    assert collect_sorted_rows(unlisted_df) == [
        ("Listed.test ", 1, 1, 1, MONDAY, MONDAY, True),
        ("new.test", 2, 1, 1, MONDAY, TUESDAY, False),
    ]


def test_audit_attributes_duplicate_rows_to_earlier_load(spark):
    loads = [
        (1, TUESDAY),
        (1, WEDNESDAY),
        (2, TUESDAY),
        (4, TUESDAY),
        (9, TUESDAY),
        (9, TUESDAY),
    ]
    facts = make_facts(
        spark,
        traffic_all=[(1, MONDAY, "Direct", "Sessions", 1, None, None, None, TUESDAY)],
        traffic_social=[
            (page_id, MONDAY, None, 1, 1, load_date) for page_id, load_date in loads
        ],
    )
    dim_pages = table(
        spark, "dim_pages", [(1, "A"), (2, "B"), (3, "B"), (4, None), (5, None)]
    )
    assert collect_sorted_rows(upkeep.warehouse_audit(dim_pages, facts)) == [
        ("traffic_all", TUESDAY, 1, 0, 0, 0, False),
        ("traffic_social", TUESDAY, 5, 2, 1, 2, False),
        ("traffic_social", WEDNESDAY, 1, 0, 0, 0, True),
    ]


def test_gap_is_global_only_if_no_fact_table_has_any_of_its_days(spark):
    days_by_fact = {
        "traffic_all": [MONDAY, WEDNESDAY, THURSDAY],
        "traffic_social": [MONDAY, FRIDAY],
    }
    facts = make_facts(
        spark,
        **{name: [(1, day) for day in days * 2] for name, days in days_by_fact.items()},
    )
    expected = [
        ("traffic_all", TUESDAY, TUESDAY, 1, True),
        ("traffic_social", TUESDAY, THURSDAY, 3, False),
    ]
    assert collect_sorted_rows(upkeep.missing_load_days(facts)) == expected


def test_dashboards_count_views_once_and_break_ties_by_name(spark):
    measures = [
        (1, "Sessions", 4, 6),
        (1, "Downloads", 1, 6),
        (2, "Sessions", 2, None),
        (9, "Form Submissions", 1, 3),
    ]
    facts = make_facts(
        spark,
        traffic_all=[
            (page_id, MONDAY, "Direct", measure, count, 1, 1, page_views)
            for page_id, measure, count, page_views in measures
        ],
        traffic_social=[
            (1, MONDAY, source, sessions)
            for source, sessions in [("b", 2), ("a", 1), ("a", 1), (None, 9)]
        ],
    )
    dim_pages = table(spark, "dim_pages", [(1, "A", "a", "Report"), (2, "B", "b", "")])
    assert collect_sorted_rows(
        dashboards.channel_dashboard(dim_pages, facts["traffic_all"]).drop(
            "year_month", "channel"
        )
    ) == [
        ("Other", 2, 0, 0, 0, 0),
        ("Report", 4, 1, 0, 6, 0.25),
        ("Unknown", 0, 0, 1, 0, None),
    ]
    expected = [
        (1, "A", 4, 1, 13, 0, 0, "a", None, None),
        (2, "B", 2, 0, 0, 0, 0, None, None, None),
    ]
    assert collect_sorted_rows(dashboards.page_scorecard(dim_pages, facts)) == expected
