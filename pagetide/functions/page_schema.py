"""Extract a page's program, keywords and content type from its schema.org script.

The script is searched as text rather than parsed as JSON because content management systems often emit invalid JSON.
This also lets a page without keywords be classified by the script's leading fields, such as `@type`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
    transform,
    when,
)

from pagetide.functions.html import script_texts
from pagetide.functions.text import extract_first_match, folded, has

# Markers to search for in a page's scripts.
SCHEMA_MARKER = "schema.org"
PROGRAM_PATTERN = 'articleSection":"([^"]+)"'
KEYWORDS_MARKER = 'keywords":['
# Dashboard icons by content type. If the metadata matches several types, the first listed here takes precedence.
TYPE_ICONS = {"Article": 4, "Report": 1}
OTHER_TYPE = ""
OTHER_ICON = 5


def schema_block(html: Column, position: int) -> Column:
    """Return the text of the schema.org script at `position` (1-based), or null if there is none."""
    return get(
        F.filter(script_texts(html), lambda script: has(script, SCHEMA_MARKER)),
        position - 1,
    )


def program(block: Column) -> Column:
    """Extract the first `articleSection` value that is a plain, non-empty string, or null if there is none."""
    return extract_first_match(block, PROGRAM_PATTERN)


def metadata(block: Column) -> Column:
    """Extract the contents of the block's last keyword list, falling back to the text before its first `]`."""
    return substring_index(substring_index(block, KEYWORDS_MARKER, -1), "]", 1)


def keywords(block: Column) -> Column:
    """Extract the block's distinct keywords in lowercase, or null if it has no keyword list."""
    raw_keywords = regexp_extract_all(metadata(block), lit('"([^"]*)"'), 1)
    return when(
        block.contains(KEYWORDS_MARKER),
        array_distinct(array_remove(transform(raw_keywords, folded), "")),
    )


def page_type(page_metadata: Column) -> Column:
    """Infer the content type from the metadata by case-insensitive substring match, defaulting to an empty string."""
    matches = [
        when(lower(page_metadata).contains(name.lower()), name) for name in TYPE_ICONS
    ]
    return coalesce(*matches, lit(OTHER_TYPE))


def icon(content_type: Column) -> Column:
    """Return the dashboard icon code for a content type."""
    return coalesce(
        *(when(content_type == name, code) for name, code in TYPE_ICONS.items()),
        lit(OTHER_ICON),
    )
