"""Tests for title, URL and time expressions, and for settings parsing."""

from datetime import date, datetime, timedelta

import pytest

from pagetide.functions import text, times, urls
from pagetide.functions.titles import stripped_title
from pagetide.settings import Site, parse_sites
from tests.support import evaluate


def test_all_title_suffix_occurrences_are_removed_in_one_pass(spark, site):
    expected = {
        "A - Example - Example B": "A B",
        "A - Ex - Exampleample": "A - Example",
        "A - example": "A - example",
    }
    assert (
        evaluate(spark, lambda _: stripped_title(site, "value"), expected) == expected
    )


def test_dot_is_the_only_pattern_metacharacter(spark):
    expected = {
        "a+b.c": True,
        "xa+b\ncx": True,
        "aab.c": False,
        "a+bc": False,
        "A+b.c": False,
        None: False,
    }
    assert evaluate(spark, lambda value: text.has(value, "a+b.c"), expected) == expected


def test_secure_host(spark):
    expected = {
        "https://example.org/a": "example.org",
        "http://example.org/a": "http:",
        "https://www.example.org/": "www.example.org",
        "https://a.test/?u=https://example.org/x": "example.org",
        "": "",
        None: None,
    }
    assert evaluate(spark, urls.secure_host, expected) == expected


def test_bare_host(spark):
    expected = {
        "HTTP://WWW.A.Test:80/x": "a.test",
        "app://www.www.b#c": "www.b",
        "a.test/?u=b": "",
        "x://www./": "",
    }
    assert evaluate(spark, urls.bare_host, expected) == expected


def test_seconds_are_rounded_half_to_even_without_carry(spark):
    expected = {
        0.0: "0:00",
        2.5: "0:02",
        3.5: "0:04",
        59.6: "0:60",
        3725.0: "62:05",
        -1.0: "-1:59",
        None: None,
    }
    assert evaluate(spark, times.minutes_and_seconds, expected, "double") == expected


def test_slot_start_preserves_times_in_session_timezone_dst_gap(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    actual = evaluate(
        spark,
        lambda value: times.slot_start(value, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert actual == dict(
        zip(timestamps, [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)])
    )


def test_date_range_is_inclusive():
    assert times.DateRange(date(2024, 2, 28), date(2024, 3, 1)).days[1:] == [
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    assert times.DateRange(date(2024, 3, 2), date(2024, 3, 1)).days == []


def test_parse_sites_returns_sites_in_config_order():
    sites = parse_sites("""
        [[sites]]
        host = "a.test"
        title_suffix = " | A"
        form_goal = "signup"
        other_goals = ["signup", "gift"]
        min_page_views = 3

        [[sites]]
        host = "b.test"
        title_suffix = ""
        """)
    assert (sites[0].goals, sites[0].min_page_views, sites[1]) == (
        ("signup", "gift"),
        3,
        Site("b.test", ""),
    )


def test_parse_sites_rejects_settings_without_sites():
    with pytest.raises(ValueError, match="no site"):
        parse_sites("")
