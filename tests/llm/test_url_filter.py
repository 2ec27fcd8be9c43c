"""Test that rules classify matching URLs and boosted trees classify the rest."""

import re
from collections import Counter
from math import log2
from random import Random

import numpy as np
import pytest

from pagetide.llm import queries, url_filter
from pagetide.llm.boosting import fit_trees
from pagetide.llm.queries import URL_RULES
from pagetide.llm.sampling import bounded_sample
from pagetide.llm.url_filter import (
    Rule,
    entropy,
    fit_url_model,
    classify_urls,
    label_by_rules,
)
from tests.llm.support import (
    PAGE_SCHEMA,
    frame,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import evaluate, collect_sorted_rows, sample_folder

# Synthetic URLs mapped to their expected host, path, rule and verdict.
CASES = {
    "https://Blog.EXAMPLE.org/es/1?x=/#y": (
        "blog.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://example.org/EN/17": ("example.org", "/EN/17", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "x://org/": ("org", "/", "org/", "allow"),
    "http://a.org": ("a.org", "", None, "allow"),
    "http://a.org?next=http://b.com/de/": ("a.org", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://É.com/de/\n水#": ("É.com", "/de/\n水", "com/de/", "block"),
    "http://a.com/fr/"
    + "x" * 100_000: ("a.com", "/fr/" + "x" * 100_000, "com/fr/", "allow"),
    "a.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_rules_handle_edge_cases_with_untrained_model(spark):
    rows = [*enumerate(CASES), (0, next(iter(CASES))), (None, None)]
    pages = with_conflicting_columns(frame(spark, rows, PAGE_SCHEMA))
    model = fit_url_model(make_labelled_df(spark, [("a", None)]))
    classified_df = classify_urls(pages, URL_RULES, model)
    expected = [
        (page_id, *CASES[url], 0.5)
        for page_id, url in sorted(rows[:-1], key=lambda row: row[0]) + rows[-1:]
    ]
    assert collect_sorted_rows(classified_df) == expected and not uses_python_udf(
        classified_df
    )
    assert classify_urls(pages.limit(0), [], model).collect() == []
    assert dict(label_by_rules(pages, URL_RULES).collect()) == {
        url: verdict == "block" for url, (_, _, rule, verdict) in CASES.items() if rule
    }


def test_trees_learn_lexical_features_and_blocked_domain_suffixes(spark):
    rng = Random(3)

    def generate_example():
        has_digits, has_tracking, is_bad_domain = (
            rng.random() < 0.25 for _ in range(3)
        )
        subdomain = (
            f"{rng.randrange(10**7)}-x"
            if has_digits
            else "".join(rng.choices("abcdefgh", k=7))
        )
        domain = rng.choice(
            ["aa.test", "dd.test"] if is_bad_domain else ["bb.test", "cc.test"]
        )
        query = "&".join(
            f"k{i}=v"
            for i in range(rng.randint(5, 8) if has_tracking else rng.randint(0, 2))
        )
        return (
            f"https://{subdomain}.{domain}/{rng.randrange(999)}?{query}",
            has_digits or has_tracking or is_bad_domain,
        )

    examples = [generate_example() for _ in range(2_000)]
    model = fit_url_model(make_labelled_df(spark, examples[:1_500]), max_examples=1_000)
    classified_df = classify_urls(
        frame(spark, enumerate(url for url, _ in examples[1_500:]), PAGE_SCHEMA),
        [],
        model,
    )
    predictions = [
        verdict == "block"
        for _, verdict in collect_sorted_rows(classified_df, "page_id", "verdict")
    ]
    assert (
        np.mean(np.equal(predictions, [blocked for _, blocked in examples[1_500:]]))
        >= 0.98
    )


def test_lexical_features_match_reference_implementation(spark):
    def shannon_entropy(text):
        return -sum(
            count / len(text) * log2(count / len(text))
            for count in Counter(text).values()
        )

    def digit_ratio(text):
        return len(re.findall("[0-9]", text)) / max(len(text), 1)

    def compute_expected_features(url, host, path):
        query, filename = (
            url.partition("#")[0].partition("?")[2],
            path.rpartition("/")[2],
        )
        path_depth, param_count = (
            len(list(filter(None, parts)))
            for parts in (path.split("/"), query.split("&"))
        )
        counts = [
            *map(len, (url, host, path, query)),
            host.count("."),
            path_depth,
            host.count("-"),
        ]
        extension_length = len(filename.rpartition(".")[2]) if "." in filename else 0
        return [
            *counts,
            digit_ratio(url),
            digit_ratio(host),
            shannon_entropy(url),
            shannon_entropy(host),
            param_count,
            query.count("="),
            extension_length,
        ]

    urls = [*CASES, "https://a-1.b-22.test/x//y.tar.gz?a=1&&b=2=3&c#d=4"]
    parsed_df = url_filter._with_url_parts(frame(spark, enumerate(urls), PAGE_SCHEMA))
    features_df = parsed_df.select(
        "url", "host", "path", *url_filter._lexical_features().values()
    )
    for url, host, path, *actual in features_df.collect():
        assert actual == pytest.approx(compute_expected_features(url, host, path))


def test_first_split_maximizes_gain():
    rng = np.random.default_rng(5)
    features = rng.integers(0, 9, (400, 4)).astype(float)
    labels = rng.random(400) < 0.2 + 0.05 * features[:, 2] + 0.15 * (features[:, 0] > 5)
    model = fit_trees(features, labels, trees=1, depth=1)
    base_rate = 1 / (1 + np.exp(-model.prior))

    def compute_gain(split):
        leaves = [
            labels[(features[:, split[0]] > split[1]) == is_above]
            for is_above in (False, True)
        ]
        return sum(
            (leaf - base_rate).sum() ** 2
            / (len(leaf) * base_rate * (1 - base_rate) + 1)
            for leaf in leaves
        )

    assert (*model.trees[0].features, *model.trees[0].thresholds) == max(
        np.ndindex(4, 9), key=compute_gain
    )


def test_unseen_hosts_score_near_base_rate(spark):
    rng = Random(6)

    def generate_url(host):
        return f"http://{host}/{rng.choice('abc')}/{rng.randrange(10**4, 10**5)}"

    hosts = ["ab.cd", "ba.cd", "ab.dc", "ba.dc"]
    model = fit_url_model(
        make_labelled_df(
            spark, [(generate_url(host), host == "ab.cd") for host in hosts * 1_500]
        )
    )
    classified_df = classify_urls(
        frame(
            spark, enumerate(map(generate_url, ["ef.gh"] * 200 + hosts)), PAGE_SCHEMA
        ),
        [],
        model,
    )
    *unseen_scores, blocked_score, _, _, allowed_score = (
        score
        for _, score in collect_sorted_rows(classified_df, "page_id", "block_chance")
    )
    assert (
        np.mean(unseen_scores) == pytest.approx(0.25, abs=0.06)
        and allowed_score < 0.02
        and blocked_score > 0.98
    )


@pytest.mark.samples
def test_query_is_accurate_on_held_out_urls_and_allows_most_unmatched_urls(spark):
    results = queries.url_filter_decisions(spark, sample_folder("sf0.1")).toPandas()
    held_out = results[results.held_out & results.rule.notna()]
    unmatched = results[results.rule.isna()]
    assert (
        len(held_out) > 200
        and np.mean((held_out.block_chance > 0.5) == (held_out.verdict == "block"))
        >= 0.95
    )
    assert np.mean(unmatched.verdict == "block") < 0.35


def test_tree_log_odds_match_between_sql_and_numpy(spark):
    features = np.random.default_rng(4).normal(size=(1_500, 3)).round(1)
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)
    model = fit_trees(features[:1_000], labels[:1_000], trees=20, depth=3)
    log_odds_df = spark.createDataFrame(
        features.tolist(), "a double, b double, c double"
    ).select(model.log_odds_column("abc"))
    assert [row[0] for row in log_odds_df.collect()] == pytest.approx(
        model.log_odds(features)
    )
    assert np.mean((model.log_odds(features[1_000:]) > 0) == labels[1_000:]) >= 0.95


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(
            bounded_sample(spark.range(0, 5_000, 1, num_partitions), 5_000, "id", 100)
        )
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(100), 100, "id", 100).count() == 100


def test_entropy(spark):
    assert evaluate(spark, entropy, ["", "aaaa", "ab🌱\n", "aabc"]) == pytest.approx(
        {"": 0, "aaaa": 0, "ab🌱\n": 2, "aabc": 1.5}
    )


def test_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="deny"):
        Rule("deny", "a.test")
