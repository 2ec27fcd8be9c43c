"""Graph algorithms over a site's renamed pages, redirects and internal links.

Each iteration is materialized to a scratch table to truncate lineage, so a lost executor costs at most one iteration.
Salted joins mitigate the skew caused by high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from pagetide.functions import html, urls
from pagetide.functions.events import is_page_view
from pagetide.functions.titles import (
    PLACEHOLDER_TITLES,
    is_content_page,
    stripped_title,
)
from pagetide.operators import metrics
from pagetide.operators.components import find_connected_components
from pagetide.operators.joins import Lookup, salted_join, union_by_name
from pagetide.operators.pages import fetched
from pagetide.operators.reports import report
from pagetide.settings import Site
from pagetide.sources import scratch

DAMPING = 0.85


def page_identity_groups(hits: DataFrame, site: Site) -> DataFrame:
    """Assign each title to its connected component in the graph of titles and URLs linked by page views."""
    base_url = urls.strip_query_and_fragment(col("full_page_url"))
    valid_views = hits.filter(
        is_page_view() & is_content_page(site) & ~base_url.isin(*PLACEHOLDER_TITLES)
    )
    title_urls = scratch.save(
        report(
            valid_views,
            [stripped_title(site), base_url.alias("url")],
            [metrics.page_views()],
        )
    )

    # Represent each URL by its minimum title, so only URLs with multiple titles produce edges between titles.
    min_title_by_url = scratch.save(
        title_urls.groupBy("url").agg(F.min("page_title").alias("low"))
    )
    edges = salted_join(title_urls, min_title_by_url, ["url"]).select(
        "page_title", "low"
    )
    components = find_connected_components(edges).withColumnRenamed(
        "node", "page_title"
    )

    url_counts = min_title_by_url.select(
        col("low").alias("page_title"), lit(1).alias("urls")
    )
    title_totals = (
        union_by_name([title_urls.drop("url"), url_counts])
        .groupBy("page_title")
        .agg(count("urls").alias("urls"), F.sum("page_views").alias("page_views"))
    )
    group_title = coalesce("root", "page_title")
    members = scratch.save(
        title_totals.join(components, "page_title", "left").withColumn(
            "group_title", group_title
        )
    )
    group_totals = members.groupBy("group_title").agg(
        count("*").alias("group_titles"),
        F.sum("urls").alias("group_urls"),
        F.sum("page_views").alias("group_views"),
    )
    enriched_members = salted_join(
        members, scratch.save(group_totals), ["group_title"], counted_in="group_titles"
    )
    return enriched_members.select("page_title", *group_totals.columns)


def resolve_redirects(snapshots: DataFrame) -> DataFrame:
    """Resolve each stored URL to its final URL, hop count and outcome: `page`, `failed`, `missing` or `loop`.

    Uses pointer jumping: each iteration replaces a URL's target with that target's own target, doubling the distance
    covered. Once an iteration resolves no new URLs, all remaining URLs lead into redirect loops.
    """
    is_redirect = col("redirect_url").isNotNull()
    outcome = col("outcome")
    initial_state = snapshots.select(
        "page_url",
        when(
            ~is_redirect, when(col("html").isNotNull(), "page").otherwise("failed")
        ).alias("outcome"),
        coalesce("redirect_url", "page_url").alias("final_url"),
        is_redirect.cast("long").alias("hops"),
    )
    state, pending_count = scratch.save_and_measure(
        initial_state, count_if(outcome.isNull())
    )
    resolved_dfs, prev_pending_count = [], None
    while pending_count not in (0, prev_pending_count):
        targets = union_by_name([*resolved_dfs, state]).select(
            col("page_url").alias("final_url"), struct("*").alias("onward")
        )
        resolved_dfs.append(state.filter(outcome.isNotNull()))
        next_state = salted_join(
            state.filter(outcome.isNull()), targets, ["final_url"], "left"
        ).select(
            "page_url",
            when(col("onward").isNull(), "missing")
            .otherwise(col("onward.outcome"))
            .alias("outcome"),
            coalesce("onward.final_url", "final_url").alias("final_url"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        )
        prev_pending_count = pending_count
        state, pending_count = scratch.save_and_measure(
            next_state, count_if(outcome.isNull())
        )

    loops = state.filter(outcome.isNull()).select(
        "page_url", lit("loop").alias("outcome")
    )
    return union_by_name(
        [*resolved_dfs, state.filter(outcome.isNotNull()), loops]
    ).withColumn("hops", col("hops").cast("int"))


def with_final_urls(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Replace each `page_url` with its final URL if its redirects resolve to a stored page."""
    final_urls = (
        resolve_redirects(snapshots)
        .filter(col("outcome") == "page")
        .select("page_url", "final_url")
    )
    resolved = pages.join(final_urls, "page_url", "left").withColumn(
        "page_url", coalesce("final_url", "page_url")
    )
    return resolved.select(*pages.columns)


def page_rank(
    links: DataFrame, nodes: DataFrame, node_count: int, iterations: int
) -> DataFrame:
    """Add PageRank as `link_rank` to `nodes`, keyed by `node`. `links` has `source`, `target` and a `share` weight.

    Only link contributions are computed per node. The remaining rank, from random jumps and dangling nodes, is
    distributed uniformly and tracked as a single scalar: 1 minus the sum of all contributions.
    """
    # Cache the links partitioned by source so that each iteration shuffles only the ranks.
    links = links.repartition("source").sortWithinPartitions("source").persist()
    contributions = nodes.select("node", lit(0.0).alias("received")).filter(lit(False))
    uniform_share = 1 / max(node_count, 1)
    rank = lit(uniform_share)
    try:
        for _ in range(iterations):
            ranked_links = links.join(
                contributions.withColumnRenamed("node", "source"), "source", "left"
            )
            incoming_rank = (DAMPING * F.sum(rank * col("share"))).alias("received")
            next_contributions = ranked_links.groupBy(col("target").alias("node")).agg(
                incoming_rank
            )
            contributions, total_contribution = scratch.save_and_measure(
                next_contributions, F.sum("received")
            )
            rank = (
                coalesce("received", lit(0.0))
                + (1 - total_contribution) * uniform_share
            )
    finally:
        links.unpersist()
    return (
        nodes.join(contributions, "node", "left")
        .withColumn("link_rank", rank)
        .drop("received")
    )


def internal_link_rank(snapshots: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each stored page's in-degree, out-degree and PageRank over the links between stored pages."""
    page_url = col("page_url")
    targets = transform(
        html.link_hrefs(col("html")),
        lambda href: urls.resolve_link_target(href, page_url),
    )
    parsed_pages = fetched(snapshots).select(
        page_url,
        monotonically_increasing_id().alias("node"),
        array_except(targets, array(page_url)).alias("targets"),
    )
    pages, page_count = scratch.save_and_measure(parsed_pages, count("*"))
    nodes = Lookup.of(pages.select("page_url", "node"))
    raw_links = pages.select(
        col("node").alias("source"), explode("targets").alias("page_url")
    )
    links = scratch.save(
        nodes.attach(raw_links, "page_url").select(
            "source", col("node").alias("target")
        )
    )

    in_degrees = links.groupBy(col("target").alias("node")).agg(
        count("*").alias("in_links")
    )
    out_degrees = links.groupBy(col("source").alias("node")).agg(
        count("*").alias("out_links")
    )
    link_weights = out_degrees.select(
        col("node").alias("source"), (1 / col("out_links")).alias("share")
    )
    return (
        page_rank(
            links.join(link_weights, "source"), nodes.rows, page_count, iterations
        )
        .join(in_degrees, "node", "left")
        .join(out_degrees, "node", "left")
        .fillna(0, ["in_links", "out_links"])
        .select("page_url", "in_links", "out_links", "link_rank")
    )
