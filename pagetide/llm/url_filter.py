"""URL filtering: rules where one fits, and gradient-boosted trees on lexical features for all other URLs.

Rules, features and trees are all built-in expressions, so no URL leaves the JVM to be judged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from pagetide.llm.boosting import BoostedTrees, fit_trees
from pagetide.llm.sampling import bounded_sample
from pagetide.operators.joins import Lookup
from pagetide.session import run_concurrently
from pagetide.sources import scratch

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Statistics are kept for these keys: so many last labels of the host, with one of the starts of the path.
_KEYS = {
    "top_level": (1, 0),
    "domain": (2, 0),
    "subdomain": (3, 0),
    "top_level_folder": (1, 1),
    "domain_folder": (2, 1),
    "domain_branch": (2, 2),
}
# Nothing, the first folder, and that folder with the next character.
_PATH_PREFIX_PATTERNS = ("^", "^/?[^/]*", "(?s)^/?[^/]*/?.?")
# One example in so many is shown to the trees as if some of its keys had never been seen.
_KEY_DROPOUT_ODDS = 3


@dataclass(frozen=True)
class Rule:
    """Gives its `verdict` to the URLs on a lower-case `host` or any subdomain whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"The verdict of the rule {self.name} must be {ALLOW} or {BLOCK}, not {self.verdict!r}."
            )

    @property
    def name(self) -> str:
        """The host and path, written together."""
        return self.host + self.path

    def fits(self) -> Column:
        """Whether the rule fits a row's `host` and `path`."""
        on_host = (col("host") == self.host) | col("host").endswith(f".{self.host}")
        return on_host & col("path").startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """The trees, the label counts of every kind of key, and the share of all labelled URLs that is blocked."""

    trees: BoostedTrees
    key_counts: Mapping[str, Lookup]
    base_rate: float

    def with_block_chance(self, urls: DataFrame) -> DataFrame:
        """Rows of `url`, `host` and `path` with their `block_chance`."""
        described, names = _with_features(
            urls, self.key_counts, self.base_rate, lambda *_: lit(1)
        )
        chance = 1 / (1 + exp(-self.trees.log_odds_column(names)))
        return described.select(*urls.columns, chance.alias("block_chance"))


def fit_url_model(
    labelled: DataFrame, max_examples: int = 20_000, trees: int = 30, depth: int = 3
) -> UrlModel:
    """Learn from rows of `url` and boolean `blocked`. Null labels are ignored, and a URL labelled both ways is blocked.

    The statistics of host suffixes, alone and with the start of the path, cover every labelled URL. The trees are
    fitted on at most `max_examples` of them, chosen by hash. The URLs are split in two halves, and each learns from
    the statistics of the other, so none sees its own label. Some have keys hidden from them, which teaches the trees
    what to make of a host or folder that they have never seen.
    """
    known = (
        labelled.filter(col("blocked").isNotNull())
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )
    halved = _with_url_parts(known).withColumn("half", pmod(F.hash("url"), lit(2)))
    known, totals = scratch.save_and_observe(
        halved, count("*").alias("seen"), count_if("blocked").alias("blocked")
    )
    base_rate = (totals["blocked"] + 1) / (totals["seen"] + 2)
    counts = run_concurrently(
        labelled.sparkSession, lambda kind: Lookup.of(_count_labels(known, kind)), _KEYS
    )

    sample = bounded_sample(known, totals["seen"], "url", max_examples)
    described, names = _with_features(sample, counts, base_rate, _training_weight)
    examples = np.array(
        sorted(described.select("blocked", *names).collect()), float
    ).reshape(-1, len(names) + 1)
    return UrlModel(
        fit_trees(examples[:, 1:], examples[:, 0], trees, depth), counts, base_rate
    )


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The URLs that a rule fits, as examples for `fit_url_model`."""
    ruled = _with_matching_rule(_with_url_parts(pages.select("url")), rules)
    return ruled.filter(col("rule").isNotNull()).select(
        "url", (col("ruling") == BLOCK).alias("blocked")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, block_above: float = 0.5
) -> DataFrame:
    """For every row, repeated ones too, its `page_id`, `host`, `path`, `rule`, `verdict` and `block_chance`.

    The host follows the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and the path follows it up to `?` or
    `#`. Both are empty for a null URL or one without `://`. The longest fitting rule decides, and of two equally long
    ones the one that blocks. Without a rule, a URL is blocked if its chance exceeds `block_above`; a model that has
    seen no examples gives 0.5.
    """
    scored = _with_matching_rule(
        model.with_block_chance(_with_url_parts(pages.select("page_id", "url"))), rules
    )
    verdict = coalesce(
        "ruling", when(col("block_chance") > block_above, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "block_chance"
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    return urls.withColumns(
        {"url": url, "host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    fitting = (
        when(rule.fits(), array(lit(rule.name), lit(rule.verdict))) for rule in ordered
    )
    longest = coalesce(*fitting, lit(None).cast("array<string>"))
    return urls.withColumns({"rule": longest[0], "ruling": longest[1]})


def _char_count(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _char_ratio(text: Column, characters: str) -> Column:
    return _char_count(text, characters) / greatest(length(text), lit(1))


def entropy(text: Column) -> Column:
    """The Shannon entropy of a text's characters, in bits. It is 0 for an empty text."""

    def add(bits: Column, character: Column) -> Column:
        share = 1 - length(replace(text, character)) / length(text)
        return bits - share * log2(share)

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)), lit(0.0), add
    )


def _lexical_features() -> dict[str, Column]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": _char_count(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": _char_count(host, "-"),
        "digit_ratio": _char_ratio(url, "0123456789"),
        "host_digit_ratio": _char_ratio(host, "0123456789"),
        "url_entropy": entropy(url),
        "host_entropy": entropy(host),
        "parameters": regexp_count(query, lit("[^&]+")),
        "parameter_values": _char_count(query, "="),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _key(kind: str) -> Column:
    labels, path_start = _KEYS[kind]
    return xxhash64(
        substring_index("host", ".", -labels),
        regexp_extract("path", _PATH_PREFIX_PATTERNS[path_start], 0),
    )


def _count_labels(known: DataFrame, kind: str) -> DataFrame:
    """Per key, how many URLs of each half were `seen` and how many of them are `blocked`."""
    counts = []
    for half in (0, 1):
        own = col("half") == half
        counts += [
            count_if(own).alias(f"seen_{half}"),
            count_if(own & col("blocked")).alias(f"blocked_{half}"),
        ]
    return known.groupBy(_key(kind).alias("key")).agg(*counts)


def _training_weight(kind: str, half: int) -> Column:
    """The other half counts twice, as both will later. A stranger loses one of its keys and all that narrow it."""
    labels, path_start = _KEYS[kind]
    wider = [
        place
        for place, own in enumerate(_KEYS.values())
        if own[0] <= labels and own[1] <= path_start
    ]
    hidden = pmod(F.hash("url", "host"), lit(_KEY_DROPOUT_ODDS * len(_KEYS))).isin(
        wider
    )
    return when(hidden | (col("half") == half), 0).otherwise(2)


def _with_features(
    urls: DataFrame,
    counts: Mapping[str, Lookup],
    base_rate: float,
    weight: Callable[[str, int], Column],
) -> tuple[DataFrame, list[str]]:
    """`urls` with a column for each feature, and their names. The counts of each kind and half have their `weight`."""
    lexical = _lexical_features()
    names = list(lexical)
    for kind, lookup in counts.items():
        seen, blocked = (
            sum(weight(kind, half) * zeroifnull(f"{what}_{half}") for half in (0, 1))
            for what in ("seen", "blocked")
        )
        # Rates are drawn towards the base rate by two examples, and so equal it for a key that was never seen.
        statistics = {
            f"{kind}_block_rate": (blocked + 2 * base_rate) / (seen + 2),
            f"{kind}_examples": seen,
        }
        attached = lookup.attach(urls.withColumn("key", _key(kind)), "key", how="left")
        urls = attached.withColumns(statistics).drop(*lookup.rows.columns)
        names += statistics
    return urls.withColumns(lexical), names
