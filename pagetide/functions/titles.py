"""Column expressions for page titles, the grouping key for all traffic reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, replace

from pagetide.settings import Site

# Placeholders that the tracker sends for missing values.
PLACEHOLDER_TITLES = ("", "(not set)")


def stripped_title(site: Site, column: str = "page_title") -> Column:
    """Return the title with every occurrence of the site's suffix removed, aliased as `page_title`."""
    return replace(col(column), lit(site.title_suffix), lit("")).alias("page_title")


def has_valid_title(site: Site) -> Column:
    """Check that the raw title is not null, a placeholder or the error page title."""
    title = col("page_title")
    return title.isNotNull() & ~title.isin(
        *PLACEHOLDER_TITLES, site.not_found_title + site.title_suffix
    )


def is_content_page(site: Site) -> Column:
    """Like `has_valid_title`, but check the stripped title so that variants without the suffix are also rejected."""
    return col("page_title").isNotNull() & ~stripped_title(site).isin(
        *PLACEHOLDER_TITLES, site.not_found_title
    )


def page_day_key() -> Column:
    """Concatenate title and date into a join key for dashboard tools that only support single-column joins."""
    return concat(col("page_title"), lit("_"), col("event_date").cast("string"))
