"""Selects the pages to report on and enriches them with metadata from their HTML snapshots."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    get,
    isnull,
    lit,
    nullif,
    when,
)

from pagetide.functions import html, page_schema, urls
from pagetide.functions.events import has_event_date, is_page_view
from pagetide.functions.json_members import get_member_strings, parse_json_object
from pagetide.functions.titles import has_valid_title, stripped_title
from pagetide.operators import metrics
from pagetide.operators.joins import Lookup
from pagetide.operators.ordering import top_value_by, top_n_per_group
from pagetide.operators.reports import report
from pagetide.settings import Site

SCHEMA_COLUMNS = ("program", "metadata", "page_type", "icon")


def is_site_page(site: Site) -> Column:
    """Check whether a row's raw title and URL identify a content page of the site."""
    return has_valid_title(site) & urls.is_on_site(site) & ~urls.is_people_page(site)


def views_by_page(hits: DataFrame) -> DataFrame:
    """Count page views per raw title and URL, excluding hits without an event date."""
    return report(
        hits.filter(is_page_view() & has_event_date()),
        ["page_title", "full_page_url"],
        [metrics.page_views()],
    )


def filter_eligible(page_views: DataFrame, site: Site) -> DataFrame:
    """Filter `views_by_page` output to the site's content pages that meet the view threshold."""
    return page_views.filter(
        is_site_page(site) & (col("page_views") >= site.min_page_views)
    )


def page_seeds(eligible: DataFrame, site: Site) -> DataFrame:
    """Convert `filter_eligible` output into the pages to look up: snapshot URL, raw title and stripped title."""
    return eligible.select(
        col("page_title").alias("raw_title"),
        urls.page_url(),
        stripped_title(site),
        lit(site.host).alias("site"),
        "page_views",
    )


def eligible_pages(hits: DataFrame, site: Site) -> DataFrame:
    """Return the site's content pages that meet the view threshold within `hits`, one row per raw title and URL."""
    return page_seeds(filter_eligible(views_by_page(hits), site), site)


def daily_titles(hits: DataFrame, site: Site) -> DataFrame:
    """Return the most viewed stripped title per content URL and day, breaking ties by the smallest title."""
    views = hits.filter(is_page_view() & has_event_date() & is_site_page(site))
    by_title = report(
        views,
        [urls.page_url(), "event_date", stripped_title(site)],
        [metrics.page_views()],
    )
    return by_title.groupBy("page_url", "event_date").agg(
        top_value_by("page_title", "page_views").alias("page_title")
    )


def fetched(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots whose fetch returned HTML."""
    return snapshots.filter(col("html").isNotNull())


@cache
def _fields() -> dict[str, Column]:
    """Return the page field expressions in dependency order. Cached, as building them takes hundreds of JVM calls."""
    return {
        "fetched": col("html").isNotNull(),
        "encoded_title": html.head_title(col("html")),
        "title": html.decode_entities(col("encoded_title")),
        "program": page_schema.program(col("block")),
        "metadata": page_schema.metadata(col("block")),
        "page_type": page_schema.page_type(col("metadata")),
        "icon": page_schema.icon(col("page_type")),
    }


def _with_fields(df: DataFrame, *field_groups: list[str]) -> DataFrame:
    for names in field_groups:
        df = df.withColumns({name: _fields()[name] for name in names})
    return df


def _with_title(snapshots: DataFrame) -> DataFrame:
    return _with_fields(snapshots, ["fetched", "encoded_title"], ["title"])


def with_schema_block(snapshots: DataFrame, site: Site) -> DataFrame:
    """Add `block`, the text of the schema script that describes the page."""
    return snapshots.withColumn(
        "block", page_schema.schema_block(col("html"), site.schema_block)
    )


def with_schema_metadata(snapshots: DataFrame, site: Site) -> DataFrame:
    """Add the `SCHEMA_COLUMNS` extracted from the page's schema script."""
    return _with_fields(
        with_schema_block(snapshots, site),
        ["program", "metadata"],
        ["page_type"],
        ["icon"],
    )


def html_titles(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's decoded title and whether it has HTML."""
    return _with_title(snapshots).select("page_url", "fetched", "title")


def page_schema_metadata(snapshots: DataFrame, site: Site) -> DataFrame:
    """Extract the program, keyword text, content type and icon from every snapshot that has HTML."""
    return with_schema_metadata(fetched(snapshots), site).select(
        "page_url", *SCHEMA_COLUMNS
    )


def metadata_misreadings(snapshots: DataFrame, site: Site) -> DataFrame:
    """Compare each fetched page's JSON-parsed metadata with the catalog's text-based extraction.

    `status` is `none` without a schema script, `broken` if `parse_json_object` rejects it, and otherwise `parsed`. Only
    top-level members are read. The type is derived from the keywords, falling back to `@type`. `differs` flags parsed
    pages whose program or type doesn't match the catalog's. No shuffle is required.
    """
    text_metadata = with_schema_metadata(fetched(snapshots), site).select(
        "page_url",
        "block",
        parse_json_object(col("block")).alias("parsed"),
        col("program").alias("text_program"),
        col("page_type").alias("text_type"),
    )
    parsed = col("parsed")
    json_metadata = text_metadata.withColumns(
        {
            "status": when(isnull("block"), "none")
            .when(parsed.isNull(), "broken")
            .otherwise("parsed"),
            "program": get(get_member_strings(parsed, "articleSection"), 0),
            "keywords": array_join(get_member_strings(parsed, "keywords"), "|"),
            "types": array_join(get_member_strings(parsed, "@type"), "|"),
        }
    ).withColumn("keywords", nullif("keywords", lit("")))
    classified = json_metadata.withColumn(
        "page_type", page_schema.page_type(coalesce("keywords", "types"))
    )
    is_match = col("program").eqNullSafe(col("text_program")) & (
        col("page_type") == col("text_type")
    )
    differs = ((col("status") == "parsed") & ~is_match).alias("differs")
    return classified.select(
        "page_url",
        "status",
        "program",
        "keywords",
        "page_type",
        "text_program",
        "text_type",
        differs,
    )


def enrich_pages(seeds: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Enrich each seed with its snapshot's title and metadata. Seeds without HTML keep their stripped title.

    Only the seeds' HTML is parsed, before any shuffle, and only the extracted fields are joined.
    """
    seed_lookup = Lookup.of(seeds)
    extracted = with_schema_metadata(
        _with_title(seed_lookup.thin_out(fetched(snapshots), "page_url")), site
    )
    joined = seed_lookup.rows.join(
        extracted.select("page_url", "fetched", "title", *SCHEMA_COLUMNS),
        "page_url",
        "left",
    )
    return joined.select(
        when(col("fetched"), col("title"))
        .otherwise(col("page_title"))
        .alias("page_title"),
        "page_url",
        "site",
        "page_views",
        "program",
        when(col("fetched"), col("metadata")).otherwise("").alias("metadata"),
        coalesce("page_type", lit(page_schema.OTHER_TYPE)).alias("page_type"),
        coalesce("icon", lit(page_schema.OTHER_ICON)).alias("icon"),
        "raw_title",
        col("fetched").isNotNull().alias("fetched"),
    )


def most_viewed_per_title(pages: DataFrame) -> DataFrame:
    """Deduplicate by title (including null), keeping the most viewed row and breaking ties by the smallest URL."""
    return top_n_per_group(
        pages, ["page_title"], [desc("page_views"), "page_url"], 1
    ).drop("position")


def page_catalog(seeds: DataFrame, snapshots: DataFrame, site: Site) -> DataFrame:
    """Build the catalog of enriched pages, one row per title. Traffic is reported for exactly these titles."""
    return most_viewed_per_title(
        enrich_pages(seeds, snapshots, site).drop("raw_title", "fetched")
    )
