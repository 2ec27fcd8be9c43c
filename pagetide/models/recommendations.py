"""Recommends unread pages to each user, based on what similar users read and on overall popularity.

A user's peer group is all users whose latest view was of the same page. For each group, the model stores every page
that any member read, so it is no larger than the set of user-page interactions and needs no pruning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    zeroifnull,
)

from pagetide.functions.events import hit_sort_key, is_page_view
from pagetide.functions.times import start_of_day
from pagetide.functions.titles import is_content_page, stripped_title
from pagetide.operators.joins import Lookup, salted_join, union_by_name
from pagetide.operators.ordering import top_n_per_group, with_position
from pagetide.settings import Site
from pagetide.sources import scratch

# Pseudo-count of average readers added to each group, which shrinks small groups towards overall popularity.
SHRINKAGE = 50


def page_recommendations(
    hits: DataFrame, site: Site, cutoff_date: date, top_n: int = 5
) -> DataFrame:
    """Recommend up to `top_n` unread pages to every user who viewed a page before `cutoff_date`.

    A page's score is the number of the user's peers who read it, plus `SHRINKAGE` times the share of all users who did.
    """
    is_before_cutoff = col("event_ts") < start_of_day(cutoff_date)
    views = hits.filter(
        is_page_view()
        & is_content_page(site)
        & col("user_id").isNotNull()
        & is_before_cutoff
    )
    user_titles = scratch.save(
        views.groupBy("user_id", stripped_title(site)).agg(
            F.max(hit_sort_key()).alias("latest")
        )
    )
    popularity = user_titles.groupBy("page_title").agg(count("*").alias("readers"))
    pages = Lookup.of(
        with_position(popularity, desc("readers"), "page_title").withColumnRenamed(
            "position", "page"
        )
    )
    interactions = pages.attach(user_titles, "page_title")
    user_groups = interactions.groupBy("user_id").agg(
        max_by("page", "latest").alias("group"), (count("*") + top_n).alias("reach")
    )
    users, num_users = scratch.save_and_measure(user_groups, count("*"))
    score = (
        zeroifnull("peers") + col("readers") * (SHRINKAGE / max(num_users, 1))
    ).alias("score")

    candidates = _unread_candidates(
        interactions, users, _rank_pages_by_group(interactions, users, score)
    )
    scored = (
        pages.select("page", "readers")
        .attach(candidates, "page")
        .select("user_id", "page", score)
    )
    top_pages = top_n_per_group(scored, ["user_id"], [desc("score"), "page"], top_n)
    return (
        pages.select("page", "page_title")
        .attach(top_pages, "page")
        .select("user_id", "position", "page_title")
    )


def _rank_pages_by_group(
    interactions: DataFrame, users: DataFrame, score: Column
) -> Lookup:
    """Rank each `group`'s pages by descending score, with consecutive `position`s and reader counts in `peers`."""
    joined = salted_join(
        interactions.select("user_id", "page", "readers"), users, ["user_id"]
    )
    peer_counts = joined.groupBy("group", "page", "readers").agg(
        count("*").alias("peers")
    )
    ranked = with_position(
        peer_counts.select("*", score), "group", desc("score"), "page"
    )
    return Lookup.of(ranked.drop("readers", "score"))


def _unread_candidates(
    interactions: DataFrame, users: DataFrame, rankings: Lookup
) -> DataFrame:
    """Generate unread candidate pages for each user, with `peers` counts for those from the group ranking.

    `reach` is the number of pages a user read plus the number to recommend. The top `reach` pages of the group ranking
    and of overall popularity always include the user's best pages, so cost scales with interactions, not users × pages.
    """
    bound_exprs = [F.min("position").alias("first"), F.max("position").alias("last")]
    group_bounds = Lookup.of(rankings.rows.groupBy("group").agg(*bound_exprs))
    top_positions = explode(
        sequence("first", least(col("first") + col("reach") - 1, col("last")))
    )
    peer_candidates = group_bounds.attach(users, "group").select(
        "user_id", top_positions.alias("position")
    )
    candidate_dfs = [
        rankings.select("position", "page", "peers").attach(
            peer_candidates, "position"
        ),
        users.select("user_id", explode(sequence(lit(1), "reach")).alias("page")),
        interactions.select("user_id", "page", lit(True).alias("read")),
    ]
    merged = (
        union_by_name(candidate_dfs)
        .groupBy("user_id", "page")
        .agg(F.max("peers").alias("peers"), bool_or("read").alias("read"))
    )
    return merged.filter(col("read").isNull()).drop("read")
