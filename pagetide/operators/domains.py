"""Matches referrer hosts to listed domains by longest suffix, unlike the reports, which use exact matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    max_by,
    regexp_count,
    struct,
    when,
)

from pagetide.functions.attribution import REFERRAL
from pagetide.functions.events import has_event_date
from pagetide.functions.text import folded
from pagetide.operators.joins import Lookup
from pagetide.operators.traffic import without_self_referrals
from pagetide.settings import Site


def longest_suffix_join(hosts: DataFrame, domains: Lookup) -> DataFrame:
    """Inner join each distinct row to the longest listed `domain` that its `host` equals or is a subdomain of.

    `a.m.post.example` matches `post.example`, but `outpost.example` doesn't. Each host is exploded into its suffixes
    (last label, last two labels, and so on), which are equi-joined to the domains. Suffixes are only generated for
    label counts that occur among the listed domains, so a host with a thousand labels costs no more than a typical one.
    """
    label_counts = domains.rows.agg(
        collect_set(regexp_count("domain", lit(r"\.")) + 1)
    ).scalar()
    exploded_hosts = hosts.withColumn("_depth", explode(label_counts))
    matches = domains.attach(
        exploded_hosts.withColumn(
            "domain", expr("substring_index(host, '.', -_depth)")
        ),
        "domain",
    )
    longest_match = max_by(struct(*domains.rows.columns), length("domain")).alias(
        "_longest"
    )
    return (
        matches.groupBy(*hosts.columns)
        .agg(longest_match)
        .select(*hosts.columns, "_longest.*")
    )


def listed_domains(outlets: DataFrame) -> Lookup:
    """Return a lookup from each lowercased, trimmed outlet `domain` to its first `media` name in sort order."""
    domains = outlets.groupBy(folded(col("session_source")).alias("domain")).agg(
        F.min("media").alias("media")
    )
    return Lookup.of(domains.filter(col("domain") != ""))


def matched_sources(referrals: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return each `session_source` that matches an outlet, with its `domain`, `media` and an `exact` match flag."""
    sources = (
        referrals.select("session_source")
        .distinct()
        .withColumn("host", folded(col("session_source")))
    )
    matched = longest_suffix_join(sources, listed_domains(outlets)).drop("host")
    return Lookup.of(outlets.select("session_source").distinct()).flag(
        matched, "session_source", "exact"
    )


def subdomain_referrals(hits: DataFrame, outlets: DataFrame, site: Site) -> DataFrame:
    """Count daily referral sessions per listed domain, including how many exact matching finds and misses.

    Each distinct source is matched once. A session is an exact match if any of its hits has a source exactly as listed.
    """
    referrals = without_self_referrals(
        hits.filter(has_event_date() & (col("session_medium") == REFERRAL)), site
    )
    group_keys = [col("domain").alias("listed_domain"), "event_date", "media"]
    return (
        Lookup.of(matched_sources(referrals, outlets))
        .attach(referrals, "session_source")
        .groupBy(*group_keys, "session_id")
        .agg(bool_or("exact").alias("exact"))
        .groupBy("listed_domain", *group_keys[1:])
        .agg(
            count("session_id").alias("sessions"),
            count(when(col("exact"), col("session_id"))).alias("exact_sessions"),
        )
        .withColumn("lost_sessions", col("sessions") - col("exact_sessions"))
    )
