"""Tests for the as-of join that matches traffic to the page title valid on its event date."""

import re
from datetime import date, timedelta
from itertools import pairwise
from random import Random

from pagetide.operators.renames import as_of_join, traffic_across_renames
from tests.support import assert_same_rows, hit, collect_sorted_rows, table

HISTORY = (
    "page_url string, version int, page_title string, valid_from date, valid_to date"
)
MONDAY = date(2024, 2, 5)


def day(offset):
    return None if offset is None else MONDAY + timedelta(offset)


def test_as_of_join_matches_brute_force_range_join(spark):
    rng, versions = Random(1), []
    for url in [None, *"abcdef"]:
        for version, (start, next_start) in enumerate(
            pairwise([*sorted(rng.sample(range(20), 4)), None])
        ):
            end = rng.choice([next_start, next_start, start + 1])
            versions.append(
                (url, version, rng.choice([None, "Title"]), day(start), day(end))
            )
    daily_rows = [
        (url, day(offset))
        for url in [None, *"aabcdex"]
        for offset in [None, *range(-1, 22)]
    ]

    def find_valid_version(url, event_date):
        url_versions = (row for row in versions if url and event_date and row[0] == url)
        return next(
            (
                row[1:]
                for row in url_versions
                if row[3] <= event_date < (row[4] or date.max)
            ),
            [None] * 4,
        )

    daily_df = spark.createDataFrame(daily_rows, "page_url string, event_date date")
    joined_df = as_of_join(
        daily_df, spark.createDataFrame(versions, HISTORY), "page_url"
    )
    assert_same_rows(
        collect_sorted_rows(joined_df),
        [(*row, *find_valid_version(*row)) for row in daily_rows],
    )


def test_skewed_url_keeps_page_id_and_all_views_across_renames(spark, capsys):
    titles = [("Draft", 0, 2), ("First", 2, 3), ("Final", 3, None)]
    versions = [
        ("http://hot", version, title, *map(day, bounds))
        for version, (title, *bounds) in enumerate(titles, 1)
    ]
    history_df = spark.createDataFrame(
        [*versions, ("http://new", 1, "New", MONDAY, None)], HISTORY
    )
    hits = [
        hit(timedelta(i % 5 - 1), full_page_url="hot", user_id=i % 10)
        for i in range(5_000)
    ]
    hits += [
        hits[0],
        hit(full_page_url="new", event_name="scroll", user_id=None),
        hit(full_page_url="unlisted"),
    ]
    dim_pages = table(spark, "dim_pages", [(1, "Final"), (9, "First"), (8, "First")])

    traffic_df = traffic_across_renames(
        table(spark, "hits", hits), history_df, dim_pages
    )
    traffic_df.explain()
    nodes = re.findall(
        "Window|partial_count|NestedLoop|Cartesian", capsys.readouterr().out
    )
    assert nodes == ["Window", "partial_count"]
    expected_versions = [
        (None, None),
        (1, "Draft"),
        (1, "Draft"),
        (2, "First"),
        (3, "Final"),
    ]
    assert collect_sorted_rows(traffic_df) == [
        *(
            ("http://hot", day(offset), *version, "Final", 8, 1_000, 2)
            for offset, version in enumerate(expected_versions, -1)
        ),
        ("http://new", MONDAY, 1, "New", "New", None, 0, 0),
    ]
