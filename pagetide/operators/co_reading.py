"""Computes exact page-to-page similarity from session co-occurrence, regardless of session length.

Short sessions are exploded into page pairs directly. Long sessions could span the whole site, so each page instead
stores an array of its long sessions, and their co-occurrence count is the size of the array intersection. A page's top
matches from short sessions set a similarity threshold. Only pages that could reach it through long sessions alone
probe the long-session index, and each probe keeps only its top N, so long sessions are never exploded into all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from pagetide.functions.events import is_page_view
from pagetide.functions.titles import is_content_page, stripped_title
from pagetide.operators.joins import Lookup, salted_join, union_by_name
from pagetide.operators.ordering import top_n_per_group, with_position
from pagetide.settings import Site
from pagetide.sources import scratch

SHORT_SESSION_PAGES = 200
# Approximate number of pages per block when searching a long session.
PAGES_PER_BLOCK = 2_000

_SCORE_COLUMNS = ("similarity", "shared")


def related_pages(
    hits: DataFrame,
    site: Site,
    count: int = 5,
    min_shared: int = 3,
    short_session_pages: int = SHORT_SESSION_PAGES,
) -> DataFrame:
    """Return the top `count` related pages for each page, ranked by Jaccard similarity of their session sets.

    Only pairs with at least `min_shared` sessions in common are considered.
    `short_session_pages` only selects the processing strategy for a session and does not affect the result.
    """
    content_views = hits.filter(
        is_page_view() & is_content_page(site) & col("session_id").isNotNull()
    )
    session_titles = scratch.save(
        content_views.select("session_id", stripped_title(site)).distinct()
    )
    session_counts = session_titles.groupBy("page_title").agg(
        F.count("*").alias("audience")
    )
    indexed_titles = with_position(
        session_counts.filter(col("audience") >= min_shared), "page_title"
    )
    titles = Lookup.of(indexed_titles.withColumnRenamed("position", "page"))
    session_pages = titles.select("page_title", "page").attach(
        session_titles, "page_title"
    )

    long_sessions = _long_sessions(session_pages, short_session_pages)
    session_arrays = (
        long_sessions.attach(session_pages, "session_id")
        .groupBy("page")
        .agg(collect_list("session").alias("sessions"))
    )
    sorted_sessions = sort_array(coalesce("sessions", array())).alias("sessions")
    pages = Lookup.of(
        titles.rows.join(session_arrays, "page", "left").select(
            "page", "audience", sorted_sessions
        )
    )

    short_pairs = _count_shared_short_sessions(
        long_sessions.attach(session_pages, "session_id", how="left_anti")
    )
    best = _top_related_pages(
        _score_pairs(short_pairs, pages).filter(col("shared") >= min_shared), count
    )
    if long_sessions.size_bytes:
        best = scratch.save(best)
        candidates = union_by_name(
            [best, _searched(pages.rows, best, count, min_shared)]
        )
        # The search counts only long sessions. If a pair also came from short sessions, that row has the full count.
        best = _top_related_pages(
            candidates.groupBy("page", "other").agg(
                *(F.max(name).alias(name) for name in _SCORE_COLUMNS)
            ),
            count,
        )

    with_titles = titles.select(other="page", related_title="page_title").attach(
        titles.attach(best, "page"), "other"
    )
    shared_sessions = col("shared").alias("shared_sessions")
    return with_titles.select(
        "page_title", "position", "related_title", shared_sessions, "similarity"
    )


def _top_related_pages(scored_pairs: DataFrame, count: int) -> DataFrame:
    """Return the top `count` matches per page, breaking ties by page ID, which follows title order."""
    return top_n_per_group(
        scored_pairs.select("page", "other", *_SCORE_COLUMNS),
        ["page"],
        [*map(desc, _SCORE_COLUMNS), "other"],
        count,
    )


def _jaccard_similarity(shared_count: Column, other_audience: Column) -> Column:
    return shared_count / (col("audience") + other_audience - shared_count)


def _long_sessions(session_pages: DataFrame, short_session_pages: int) -> Lookup:
    """Return a lookup of long sessions, with their rank by descending page count in `session`.

    The n-th longest session qualifies only if it has at least n pages. This bounds each page's session array by the
    square root of the input row count. When many sessions have a few hundred pages, most are paired directly, which
    is cheaper for them.
    """
    page_counts = (
        session_pages.groupBy("session_id")
        .count()
        .filter(col("count") > short_session_pages)
    )
    ranked = with_position(page_counts, desc("count"), "session_id").filter(
        col("position") <= col("count")
    )
    return Lookup.of(
        ranked.select("session_id", col("position").cast("int").alias("session"))
    )


def _count_shared_short_sessions(session_pages: DataFrame) -> DataFrame:
    """Count the `shared` sessions of each (`page`, `other`) pair, emitting both directions."""
    return (
        session_pages.groupBy("session_id")
        .agg(sort_array(collect_list("page")).alias("pages"))
        .select("pages", posexplode("pages").alias("at", "page"))
        .select("page", explode(F.slice("pages", 1, col("at"))).alias("other"))
        .groupBy("page", "other")
        .agg(F.count("*").alias("shared"))
        .select(
            stack(lit(2), "page", "other", "other", "page").alias("page", "other"),
            "shared",
        )
    )


def _score_pairs(pairs: DataFrame, pages: Lookup) -> DataFrame:
    """Add each pair's common long sessions to its `shared` count and compute its `similarity`."""
    other_pages = pages.select(
        other="page", other_audience="audience", other_sessions="sessions"
    )
    enriched = other_pages.attach(pages.attach(pairs, "page"), "other")
    with_totals = enriched.withColumn(
        "shared", col("shared") + size(array_intersect("sessions", "other_sessions"))
    )
    return with_totals.withColumn(
        "similarity", _jaccard_similarity(col("shared"), col("other_audience"))
    )


def _build_prefix_index(pages: DataFrame, min_overlap: Column) -> DataFrame:
    """Index each page by its long sessions, skipping the `min_overlap - 1` longest (prefix filtering).

    Two pages that share at least `min_overlap` sessions still have an indexed session in common.
    """
    return pages.withColumn(
        "session",
        explode(F.slice("sessions", min_overlap.cast("int"), size("sessions"))),
    )


def _searched(
    pages: DataFrame, best: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return candidate pairs that could rank among the current `best` matches, scored on long sessions only."""
    pages = pages.filter(size("sessions") >= min_shared)
    # Among pages with identical session arrays, only those with the fewest total sessions can be a top match.
    # Keep one extra, since one of them may be the probing page itself.
    candidate_pages = top_n_per_group(
        pages, ["sessions"], ["audience", "page"], count + 1
    )
    targets = scratch.save(_build_prefix_index(candidate_pages, lit(min_shared)))
    block_counts = Lookup.of(
        targets.groupBy("session").agg(
            ceil(F.count("*") / PAGES_PER_BLOCK).alias("blocks")
        )
    )
    blocks = (
        block_counts.attach(targets, "session")
        .groupBy("session", pmod(xxhash64("page"), "blocks").alias("block"))
        .agg(collect_list(struct("page", "audience", "sessions")).alias("targets"))
    )

    thresholds = best.filter(col("position") == count).select(
        "page", col("similarity").alias("bar")
    )
    min_overlap = greatest(floor(col("bar") * col("audience")), lit(min_shared))
    probes = block_counts.attach(
        _build_prefix_index(
            pages.join(thresholds, "page", "left").fillna(0.0, ["bar"]), min_overlap
        ),
        "session",
    )
    block_probes = probes.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )

    def is_candidate(target: Column) -> Column:
        max_overlap = least(size("sessions"), size(target["sessions"]))
        return (target["page"] != col("page")) & (
            _jaccard_similarity(max_overlap, target["audience"]) >= col("bar")
        )

    def with_shared_count(target: Column) -> Column:
        return target.withField(
            "shared", size(array_intersect("sessions", target["sessions"])).cast("long")
        )

    def score_target(target: Column) -> Column:
        similarity = _jaccard_similarity(target["shared"], target["audience"]).alias(
            "similarity"
        )
        return struct(
            similarity,
            target["shared"].alias("shared"),
            (-target["page"]).alias("earliness"),
        )

    overlaps = transform(F.filter("targets", is_candidate), with_shared_count)
    scores = transform(
        F.filter(overlaps, lambda target: target["shared"] >= min_shared), score_target
    )
    top_matches = inline_outer(F.slice(sort_array(scores, asc=False), 1, count))
    candidate_pairs = (
        salted_join(block_probes, blocks, ["session", "block"])
        .select("page", top_matches)
        .dropna()
    )
    return candidate_pairs.select(
        "page", (-col("earliness")).alias("other"), *_SCORE_COLUMNS
    )
