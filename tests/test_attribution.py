"""Tests for the attribution rules that correct source, medium and channel."""

import re
from itertools import product

import pytest

from pagetide.functions.attribution import (
    UNPREFIXED_SCOPE,
    corrected_channel,
    corrected_medium,
    corrected_source,
)
from pagetide.settings import parse_sites

SITE = '[[sites]]\nhost = "shop.test"\ntitle_suffix = ""\n'

# Maps raw (source, medium, referrer, channel) to corrected (source, medium, channel).
WORKED_EXAMPLES = {
    ("mail.google.com", "referral", "", "Referral"): (
        "mail.google.com",
        "email",
        "Email",
    ),
    ("partner", "transfer", "", "Referral"): ("partner", "email", "Email"),
    ("lnkd.in", "referral", "", "Referral"): ("linkedin", "social", "Organic Social"),
    ("LinkedIn", "cpc", "", "Paid Social"): ("LinkedIn", "cpc", "Paid Social"),
    ("m.facebook.com", "web-email", "", "Email"): (
        "facebook",
        "social",
        "Organic Social",
    ),
    ("t.co", "referral", "", "Referral"): ("twitter", "social", "Organic Social"),
    ("chat.com", "referral", "https://chat.com/", "Referral"): (
        "chat.com",
        "referral",
        "Referral",
    ),
    ("dlvrXit", "feed", "", "Unassigned"): ("twitter", "social", "Organic Social"),
    ("l.instagram.com", "cpc", "", "Paid Social"): (
        "instagram",
        "social",
        "Organic Social",
    ),
    ("l.instagram.com", "referral", "https://t.co/x", "Referral"): (
        "twitter",
        "social",
        "Organic Social",
    ),
    ("campaign", "fbdvby", "", "Unassigned"): ("campaign", "social", "Organic Social"),
    ("partner", None, "", "Direct"): ("partner", None, None),
    (None, "organic", None, "Organic Search"): (None, "organic", "Organic Search"),
}


def apply_attribution(spark, site, input_rows):
    df = spark.createDataFrame(
        input_rows, "source string, medium string, page_referrer string, channel string"
    )
    corrected_columns = (
        correction_fn(site, UNPREFIXED_SCOPE)
        for correction_fn in (corrected_source, corrected_medium, corrected_channel)
    )
    rows = df.select("*", *corrected_columns).collect()
    return {tuple(row[:4]): tuple(row[4:]) for row in rows}


def reference_attribution(source, medium, referrer, channel):
    def matches(text, pattern):
        return text is not None and re.search(pattern, text, re.DOTALL)

    if matches(source, "mail.google.com") or matches(medium, "web-email|sf|outlook"):
        medium = "email"
    network_patterns = {
        "linkedin": "linkedin|lnkd.in",
        "facebook": "facebook",
        "twitter": "dlvr.it|twitter",
    }
    for network, pattern in network_patterns.items():
        source = network if matches(source, pattern) else source
    if source == "t.co" or matches(referrer, "/t.co/"):
        source = "twitter"
    if matches(source, "instagram"):
        source = "instagram"
    if source in ("linkedin", "facebook", "twitter", "instagram") or matches(
        medium, "twitter|fbdvby"
    ):
        medium = "social"
    return (
        source,
        medium,
        {"social": "Organic Social", "email": "Email", None: None}.get(medium, channel),
    )


def test_worked_examples(spark, site):
    assert apply_attribution(spark, site, list(WORKED_EXAMPLES)) == WORKED_EXAMPLES


def test_lookup_tables_match_sequential_rule_evaluation(spark, site):
    hosts = [
        "",
        "mail🌱google\ncom",
        "linkedin",
        "lnkd-in",
        "facebook",
        "dlvr.it",
        "twitter",
        "t.co",
        "instagram",
    ]
    sources = [None, "tXco", *("".join(pair) for pair in product(hosts, repeat=2))]
    mediums = [
        None,
        "",
        "sf",
        "outlook-twitter",
        "web-email",
        "twitter",
        "fbdvby",
        "social",
        "email",
        "Email",
    ]
    input_rows = list(
        product(
            sources,
            mediums,
            [None, "https://t_co/", "https://t.com/"],
            [None, "Direct"],
        )
    )
    assert apply_attribution(spark, site, input_rows) == {
        row: reference_attribution(*row) for row in input_rows
    }


def test_long_chain_of_custom_rules_is_applied_in_order(spark):
    rules = [
        f'any = {{ source_is = "{step}" }}\nset = {{ source = "{step + 1}" }}'
        for step in range(40)
    ]
    rules += [
        'all = { source_has = "4.", channel_is = "Paid" }\nclear = ["medium"]',
        'any = { medium_missing = true, referrer_is = "x" }\nset = { channel = "Lost", source = "0" }',
    ]
    site = parse_sites("\n[[attribution]]\n".join([SITE, *rules]))[0]
    examples = {
        ("3", "cpc", None, "Paid"): ("0", None, "Lost"),
        ("39", "cpc", None, None): ("40", "cpc", None),
        ("t.co", "sf", "", "Paid"): ("t.co", "sf", "Paid"),
        (None, "sf", "x", None): ("0", "sf", "Lost"),
    }
    assert apply_attribution(spark, site, list(examples)) == examples


@pytest.mark.parametrize(
    ("rule", "complaint"),
    [
        ('set = { source = "a" }', "either 'any' or 'all'"),
        (
            'any = { source_like = "a" }\nset = { source = "a" }',
            "unknown test 'source_like'",
        ),
        (
            'any = { source_is = 3 }\nset = { source = "a" }',
            "neither a text nor a list",
        ),
        ('any = { source_is = "a" }\nset = { referrer = "a" }', "must set or clear"),
        ('any = { source_is = "a" }\nthen = { source = "a" }', "unknown key 'then'"),
    ],
)
def test_parse_sites_rejects_invalid_rule(rule, complaint):
    with pytest.raises(ValueError, match=f"rule 1 is invalid: .*{complaint}"):
        parse_sites(f"{SITE}[[attribution]]\n{rule}")
