"""Tests for matching hosts to the longest listed domain suffix. All hosts are synthetic."""

from itertools import product

import pytest

from pagetide.operators import joins
from pagetide.operators.domains import longest_suffix_join, subdomain_referrals
from pagetide.operators.joins import Lookup
from tests.support import MONDAY_NOON, hit, collect_sorted_rows, table


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_longest_suffix_join_matches_brute_force(
    spark, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    hosts = {
        ".".join(labels)
        for depth in range(1, 6)
        for labels in product(["a", "ba", ""], repeat=depth)
    }
    hosts.add("x." * 20_000 + "a.ba")
    domains = ["a", "a.ba", "ba.a.a.ba", ".ba", "a."]
    domain_lookup = Lookup.of(
        spark.createDataFrame([(domain,) for domain in domains], "domain string")
    )
    joined_df = longest_suffix_join(
        spark.createDataFrame([(host,) for host in [None, *hosts]], "host string"),
        domain_lookup,
    )

    matches_by_host = {
        host: [domain for domain in domains if f".{host}".endswith(f".{domain}")]
        for host in hosts
    }
    assert collect_sorted_rows(joined_df) == sorted(
        (host, max(matches, key=len))
        for host, matches in matches_by_host.items()
        if matches
    )
    joined_df.explain()
    assert "NestedLoop" not in capsys.readouterr().out


def test_session_counts_as_missed_only_if_no_hit_matches_exactly(spark, site, twice):
    def make_referral_hit(session_id, source, **fields):
        return hit(
            **{
                "session_id": session_id,
                "session_source": source,
                "session_medium": "referral",
                **fields,
            }
        )

    outlets = [
        ("Post", "post.test"),
        ("A Post", " POST.test"),
        (None, "blog.post.test"),
        ("Blank", " "),
        ("No", None),
    ]
    hits_df = twice(
        *(
            make_referral_hit("both", "post.test"),
            make_referral_hit("both", "m.post.test"),
            make_referral_hit("as listed", " POST.test"),
        ),
        *(
            make_referral_hit("cased", "M.Post.Test "),
            make_referral_hit(None, "blog.post.test"),
            make_referral_hit("other", "outpost.test"),
        ),
        *(
            make_referral_hit("blank", " "),
            make_referral_hit("null", None),
            make_referral_hit("paid", "post.test", session_medium="cpc"),
        ),
        *(
            make_referral_hit("own", "post.test", page_referrer=referrer)
            for referrer in (None, "https://example.org/a")
        ),
    )
    assert collect_sorted_rows(
        subdomain_referrals(hits_df, table(spark, "referral_sites", outlets * 2), site)
    ) == [
        ("blog.post.test", MONDAY_NOON.date(), None, 0, 0, 0),
        ("post.test", MONDAY_NOON.date(), "A Post", 3, 2, 1),
    ]
    assert subdomain_referrals(
        hits_df, table(spark, "referral_sites", []), site
    ).isEmpty()
