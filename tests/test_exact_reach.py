"""Tests that distinct user counts from stored daily bitmaps match counts from raw hits."""

from datetime import date, timedelta
from random import Random

from pagetide.functions.times import DateRange
from pagetide.jobs.reach import ExactReachStore
from pagetide.operators.user_sets import daily_user_bitmaps
from tests.support import assert_same_rows, hit, collect_sorted_rows, table

DAYS = DateRange(date(2024, 2, 5), date(2024, 2, 9)).days
RANGES = [
    DateRange(DAYS[start], DAYS[end])
    for start, end in [(0, 4), (1, 2), (2, 2), (4, 4), (3, 1)]
]
USERS = [
    None,
    -(2**63),
    -(2**63) + 63,
    -65,
    -64,
    -63,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    2**32,
    2**63 - 64,
    2**63 - 1,
]
LISTS = {
    "both": ["a", "b", "a"],
    "one": ["b", None],
    "unseen": ["z"],
    "": [None],
    None: ["a"],
}


def test_reach_from_overlapping_batches_matches_reference_counts(spark, tmp_path):
    rng = Random(1)
    hits = [
        hit(
            event_date=rng.choice([None, *DAYS[:4]]),
            full_page_url=rng.choice([None, *"abc"]),
            user_id=user_id,
        )
        for user_id in rng.choices(USERS, k=150)
    ]
    store = ExactReachStore(spark, str(tmp_path))
    store.add(table(spark, "hits", hits[:100]))
    store.add(table(spark, "hits", hits[60:]))

    def compute_expected_reach(campaign, date_range):
        visits = {
            (row["full_page_url"], row["event_date"], row["user_id"]) for row in hits
        }
        urls = "abc" if campaign is None else LISTS[campaign]
        matching_visits = [
            visit
            for visit in visits
            if None not in visit and visit[0] in urls and visit[1] in date_range.days
        ]
        return (
            campaign,
            date_range.start,
            date_range.end,
            len({user_id for *_, user_id in matching_visits}),
            len(matching_visits),
        )

    campaign_pages = [
        (campaign, url and f"http://{url}")
        for campaign, urls in LISTS.items()
        for url in urls
    ]
    reach_df = store.reach(
        table(spark, "campaign_pages", campaign_pages), RANGES + RANGES[:1]
    )
    assert_same_rows(
        collect_sorted_rows(reach_df),
        [
            compute_expected_reach(campaign, date_range)
            for campaign in LISTS
            for date_range in RANGES
        ],
    )


def test_reach_reads_only_requested_date_partitions(spark, tmp_path):
    store = ExactReachStore(spark, str(tmp_path))
    empty_campaigns_df = table(spark, "campaign_pages", [])
    assert collect_sorted_rows(store.reach(empty_campaigns_df, RANGES[:1])) == [
        (None, DAYS[0], DAYS[4], 0, 0)
    ]
    store.add(table(spark, "hits", [hit(timedelta(offset)) for offset in range(5)]))
    scanned_partitions = {
        file.split("/")[-2]
        for file in store.reach(empty_campaigns_df, RANGES[2:]).inputFiles()
        if str(tmp_path) in file
    }
    assert scanned_partitions == {f"event_date={DAYS[2]}", f"event_date={DAYS[4]}"}


def test_consecutive_user_ids_are_packed_into_bitmap_words(spark):
    hits_df = table(
        spark, "hits", [hit(user_id=user_id) for user_id in range(-320, 320)]
    )
    assert collect_sorted_rows(daily_user_bitmaps(hits_df), "word", "bits") == [
        (word, -1) for word in range(-5, 5)
    ]
