"""Test that similarity searches exactly match a brute-force all-pairs comparison."""

from collections import defaultdict
from random import Random

import pytest

from pagetide.operators import co_reading
from pagetide.operators.co_reading import related_pages
from pagetide.operators.title_matching import near_title_matches
from pagetide.sources import scratch
from tests.support import assert_same_rows, hit, collect_sorted_rows, table


def brute_force_top_matches(page_views):
    sessions_by_page = defaultdict(set)
    for session, page in page_views:
        sessions_by_page[page].add(session)
    for page, left in sessions_by_page.items():
        scores = [
            (-len(left & right) / len(left | right), -len(left & right), other)
            for other, right in sessions_by_page.items()
        ]
        top_matches = sorted(
            score for score in scores if -score[1] >= 3 and score[2] != page
        )[:5]
        for rank, (neg_similarity, neg_overlap, other) in enumerate(top_matches, 1):
            yield page, rank, other, -neg_overlap, -neg_similarity


@pytest.mark.parametrize("short_session_pages", [1, 6, 1_000])
def test_related_pages_are_independent_of_short_session_threshold(
    spark, site, short_session_pages
):
    rng = Random(4)
    pages = [f"p{i:03}" for i in range(150)]
    sessions = [
        *(rng.sample(pages[:25], rng.randint(1, 9)) for _ in range(120)),
        *([rng.choice(pages)] for _ in range(100)),
        *(rng.sample(pages, length) for length in (150, 150, 140, 120, 60, 30)),
    ]
    page_views = [
        (f"s{i}", page)
        for i, session_pages in enumerate(sessions)
        for page in session_pages
    ]
    ignored = [
        (None, "p000"),
        (None, "p001"),
        *((f"s{i}", "(not set)") for i in range(50)),
    ]
    hits_df = table(
        spark,
        "hits",
        [
            hit(session_id=session, page_title=page)
            for session, page in page_views * 2 + ignored
        ],
    )

    related_df = related_pages(hits_df, site, short_session_pages=short_session_pages)
    assert_same_rows(
        collect_sorted_rows(related_df), brute_force_top_matches(page_views)
    )


def test_long_session_search_does_not_materialize_all_pairs(spark, site, monkeypatch):
    rng = Random(7)
    pages = [f"p{i:03}" for i in range(500)]
    page_views = [(f"s{i}", page) for i in range(20) for page in rng.sample(pages, 250)]
    hits_df = table(
        spark,
        "hits",
        [hit(session_id=session, page_title=page) for session, page in page_views],
    )
    original_search = co_reading._searched
    captured_dfs = []
    monkeypatch.setattr(co_reading, "PAGES_PER_BLOCK", 200)
    monkeypatch.setattr(
        co_reading,
        "_searched",
        lambda *args: captured_dfs.append(scratch.save(original_search(*args)))
        or captured_dfs[0],
    )

    assert_same_rows(
        collect_sorted_rows(related_pages(hits_df, site)),
        brute_force_top_matches(page_views),
    )
    assert captured_dfs[0].count() <= 2 * 5 * len(page_views)


def test_near_title_matches_equal_brute_force_jaccard_matches(spark, site):
    rng = Random(5)
    vocabulary = [*"abcdefghijklmn", "é", "水,"]

    def generate_title():
        words = rng.sample(vocabulary, rng.choice([1, 4, 5, 9, 10, 12, 13, 15, 16]))
        return rng.choice([" ", "  "]).join(
            word.upper() if rng.random() < 0.2 else word for word in words
        )

    dim_titles = [generate_title() for _ in range(120)] + ["a b c d", "a b c d", " "]
    hit_titles = {generate_title() for _ in range(120)} | {
        "a b c d e",
        "A b c d d - EXAMPLE",
        "",
        dim_titles[0],
    }
    expected = []
    for unmatched_title in hit_titles - set(dim_titles):
        for page_id, dim_title in enumerate(dim_titles):
            left, right = (
                set(text.lower().replace(" - example", "").split())
                for text in (unmatched_title, dim_title)
            )
            if left and 5 * len(left & right) >= 4 * len(left | right):
                expected.append(
                    (
                        unmatched_title,
                        page_id,
                        dim_title,
                        len(left & right) / len(left | right),
                    )
                )

    hits_df = table(
        spark,
        "hits",
        [
            hit(page_title=None),
            *(hit(page_title=f"{text} - Example") for text in hit_titles),
        ],
    )
    dim_pages_df = table(spark, "dim_pages", [*enumerate(dim_titles), (-1, None)])
    assert 0.8 in {row[-1] for row in expected}
    assert_same_rows(
        collect_sorted_rows(near_title_matches(hits_df, dim_pages_df, site)), expected
    )
