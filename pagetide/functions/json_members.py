"""Parse semi-structured JSON using Spark's variant type. Malformed input never raises an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    get,
    lit,
    md5,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)


def parse_json_object(text: Column) -> Column:
    """Parse text as a variant. Return null unless it is a single valid JSON object with no duplicate keys at any depth.

    Objects that exceed the parser's limits, such as 1,000 levels of nesting, also return null.
    """
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array followed by a
    # sentinel it can't contain: its own hash. The sentinel is at index 1 only if the text is one complete value.
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    validated = F.filter(
        F.array(wrapped),
        lambda array: try_variant_get(array, "$[1]", "string") == sentinel,
    )
    return when(
        text.rlike(r"\A\s*+\{"), try_variant_get(get(validated, 0), "$[0]", "variant")
    )


def get_member_strings(parsed: Column, name: str) -> Column:
    """Return the non-empty strings in a JSON member, which may be a string or an array. Other types are ignored."""
    member = try_variant_get(parsed, f'$["{name}"]', "variant")
    values = coalesce(member.try_cast("array<variant>"), F.array(member))
    strings = F.filter(values, lambda value: schema_of_variant(value) == "STRING")
    return array_remove(strings.cast("array<string>"), "")
