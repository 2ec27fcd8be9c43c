"""Column expressions for page URLs, referrers and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from pagetide.functions.text import has
from pagetide.settings import Site


def page_url() -> Column:
    """Convert a hit's URL to the snapshot key format, aliased as `page_url`."""
    return concat(lit("http://"), col("full_page_url")).alias("page_url")


def is_on_site(site: Site) -> Column:
    """Check whether the site's host appears anywhere in a hit's URL."""
    return has(col("full_page_url"), site.host)


def is_people_page(site: Site) -> Column:
    """Check whether a hit's URL is one of the site's staff pages."""
    return has(col("full_page_url"), site.host + site.people_path)


def secure_host(referrer: Column) -> Column:
    """Extract the text between the last `https://` and the next slash, used to detect self-referrals.

    A plain `http://` referrer returns `http:`, and `www.` is preserved. Stored media facts depend on
    this, so it intentionally differs from `bare_host`.
    """
    return substring_index(substring_index(referrer, "https://", -1), "/", 1)


def bare_host(url: Column) -> Column:
    """Extract the lowercase host without the port or leading `www.`, or an empty string if the URL has no scheme."""
    return lower(regexp_extract(url, r"://(?:[wW]{3}\.)?+([^/?#:]*)", 1))


def strip_query_and_fragment(url: Column) -> Column:
    """Remove the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def resolve_link_target(href: Column, source_url: Column) -> Column:
    """Resolve a link on the page at `source_url` to its target's snapshot URL."""
    target = substring_index(href, "#", 1)
    origin = regexp_extract(source_url, r"\A([^:/?#]+://[^/?#]*)", 1)
    is_root_relative = target.startswith("/") & ~target.startswith("//")
    return when(is_root_relative, concat(origin, target)).otherwise(
        regexp_replace(target, r"\Ahttps://", "http://")
    )
