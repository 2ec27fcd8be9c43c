"""A page's user set is not replicated for every campaign that includes the page."""

from random import Random

from pagetide import session
from pagetide.functions.times import DateRange
from pagetide.operators import user_sets
from tests.support import MONDAY_NOON, hit

MONDAY = DateRange(MONDAY_NOON.date(), MONDAY_NOON.date())


def test_blockwise_reach_is_exact_for_page_shared_by_all_campaigns(
    stored, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr(user_sets, "WORDS_PER_BLOCK", 1000, raising=False)
    rng, actual = Random(3), []
    user_ids = [rng.getrandbits(64) - 2**63 for _ in range(3000)] + list(
        range(-100, 100)
    )
    users_by_page = {
        "home": user_ids[500:3100],
        **{str(page): rng.sample(user_ids, 5) for page in range(200)},
    }
    hits_df = stored(
        [
            hit(full_page_url=url, user_id=user_id)
            for url, page_users in users_by_page.items()
            for user_id in page_users
        ]
    )
    campaign_pages_df = stored(
        [(name, f"http://{url}") for name in users_by_page for url in (name, "home")],
        "campaign_pages",
    )

    def collect_reach():
        actual.extend(
            user_sets.reach(
                user_sets.daily_user_bitmaps(hits_df),
                campaign_pages_df,
                "campaign",
                [MONDAY],
            ).collect()
        )

    assert shuffled_bytes(collect_reach) < 1_000_000
    expected = {
        name: len({*page_users, *users_by_page["home"]})
        for name, page_users in users_by_page.items()
    }
    assert {row.campaign: row.total_users for row in actual} == expected | {
        None: len(set().union(*users_by_page.values()))
    }


def test_small_tasks_restores_session_config(spark):
    new_session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    for initial_value, scoped_value in (
        (None, str(session.TASK_BYTES)),
        ("1g", str(session.TASK_BYTES)),
        ("1m", "1m"),
    ):
        if initial_value:
            new_session.conf.set(key, initial_value)
        with session.small_tasks(new_session), session.small_tasks(new_session):
            assert new_session.conf.get(key) == scoped_value
        assert new_session.conf.get(key, None) == initial_value
