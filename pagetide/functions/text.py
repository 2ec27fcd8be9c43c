"""String matching and normalization helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, lower, regexp_extract_all, trim


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false instead of null."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def has(text: Column, *patterns: str) -> Column:
    """Check whether `text` contains any pattern (case-sensitive). A dot matches any character. Null returns false."""
    return any_of(contains(text, pattern) for pattern in patterns)


def text_contains_any(text: str | None, *patterns: str) -> bool:
    """Check whether a Python string contains any pattern, with the same semantics as `has`."""
    return text is not None and any(
        re.search(_to_regex(pattern), text) for pattern in patterns
    )


def contains(text: Column, pattern: str) -> Column:
    """Match a single pattern like `has`, but return null for null input."""
    literals = pattern.split(".")
    if len(literals) == 1:
        return text.contains(pattern)
    # A cheap substring search filters out most rows, so the regex only runs on the rest.
    return text.contains(max(literals, key=len)) & text.rlike(_to_regex(pattern))


def contains_sql(column: str, pattern: str) -> str:
    """Build the SQL equivalent of `contains`."""
    substring_sql = (
        f"contains({column}, {sql_literal(max(pattern.split('.'), key=len))})"
    )
    return (
        f"({substring_sql} AND {column} RLIKE {sql_literal(_to_regex(pattern))})"
        if "." in pattern
        else substring_sql
    )


def sql_literal(text: str | None) -> str:
    """Render text as a SQL literal, independent of the session's escaping and variable substitution settings."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        f"CAST(X'{text.encode().hex()}' AS STRING)"
        if re.search(r"['\\$]", text)
        else f"'{text}'"
    )


def _to_regex(pattern: str) -> str:
    return "(?s)" + ".".join(map(re.escape, pattern.split(".")))


def folded(text: Column) -> Column:
    """Trim and lowercase `text` for comparing manually entered values."""
    return lower(trim(text))


def extract_first_match(text: Column, pattern: str) -> Column:
    """Extract group 1 of the first match. Return null if nothing matches, to distinguish that from an empty group."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
