"""Tests for crawler traffic detection."""

from datetime import timedelta

from pagetide.operators.crawlers import CrawlerAudit
from tests.support import assert_same_rows, hit, collect_sorted_rows, table


def make_session_hits(user_id, session_id, count, pause, seconds, page="Crawled"):
    fields = {
        "user_id": user_id,
        "session_id": session_id,
        "engagement_seconds": seconds,
        "page_title": page,
    }
    return [hit(timedelta(seconds=pause * i), **fields) for i in range(count)]


def test_flags_crawlers_but_not_engaged_users(spark, site):
    hits = [
        *make_session_hits(1, "keen", 40, pause=90, seconds=60),
        *make_session_hits(2, "brief", 1, pause=1, seconds=0, page="Calm") * 50,
        *make_session_hits(3, "fast", 40, pause=2, seconds=5),
        *make_session_hits(3, None, 10, pause=90, seconds=5),
        *make_session_hits(None, "idle", 30, pause=90, seconds=None),
        *(
            view
            for i in range(40)
            for view in make_session_hits(4, f"fresh{i}", 1, pause=0, seconds=-1)
        ),
    ]
    audit = CrawlerAudit(table(spark, "hits", hits), site)
    assert collect_sorted_rows(audit.sessions(), "session_id", "reason") == [
        ("fast", "too_fast"),
        ("idle", "no_engagement"),
    ]
    assert collect_sorted_rows(audit.users(), "user_id", "reason") == [
        (3, "flagged_sessions"),
        (4, "no_engagement"),
    ]
    expected_inflation = [
        ("Calm", 1, 0.0, 0, 0.0, 0.0, 0.0),
        ("Crawled", 160, 2650 / 160, 120, 250.0, 3.0, 60.0),
    ]
    assert_same_rows(collect_sorted_rows(audit.page_inflation()), expected_inflation)
    assert (
        collect_sorted_rows(audit.findings(), "subject")
        == [("page",)] * 2 + [("session",)] * 2 + [("user",)] * 2
    )
