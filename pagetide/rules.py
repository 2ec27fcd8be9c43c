"""Parsing and validation of the attribution rules in a settings file.

    [[attribution]]
    all = { source_has = "facebook", medium_is = ["cpc", "paid"] }
    set = { source = "paid-network" }

A rule lists its conditions under either `any` or `all`. Each condition is a field (`source`, `medium`, `channel` or
`referrer`) with an operator suffix:

- `_has`: the field contains one of the strings. Matching is case-sensitive, and a dot matches any single character.
- `_is`: the field equals one of the strings.
- `_missing = true`: the field is null. The other two operators evaluate to false for null.

`set` assigns a new value to source, medium or channel, and `clear` lists the fields to set to null.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any, NamedTuple

CORRECTED_FIELDS = ("source", "medium", "channel")
HAS, IS, MISSING = "has", "is", "missing"


class Condition(NamedTuple):
    """A predicate on a single field."""

    field: str
    kind: str
    texts: tuple[str, ...]


class Rule(NamedTuple):
    """An attribution rule that applies `effects` when any of its `conditions` match, or all if `needs_all` is set."""

    conditions: tuple[Condition, ...]
    needs_all: bool
    effects: tuple[tuple[str, str | None], ...]


def parse_rules(entries: Any) -> tuple[Rule, ...]:
    """Parse a settings file's `attribution` tables into rules.

    Raises:
        ValueError: If a rule is invalid. The message identifies the rule and the reason.
    """
    if not isinstance(entries, list):
        raise ValueError("Attribution rules must be written as [[attribution]] tables.")
    rules = []
    for rule_number, entry in enumerate(entries, 1):
        try:
            rules.append(_parse_rule(entry))
        except ValueError as exc:
            raise ValueError(
                f"Attribution rule {rule_number} is invalid: {exc}."
            ) from None
    return tuple(rules)


def _parse_rule(entry: Any) -> Rule:
    if unknown_keys := _table(entry).keys() - {"any", "all", "set", "clear"}:
        raise ValueError(f"it has the unknown key {min(unknown_keys)!r}")
    if ("any" in entry) == ("all" in entry):
        raise ValueError("it needs either 'any' or 'all'")
    conditions = tuple(
        _parse_condition(*item)
        for item in _table(entry.get("any", entry.get("all"))).items()
    )
    new_values = _table(entry["set"]) if "set" in entry else {}
    cleared_fields = _parse_strings(entry["clear"]) if "clear" in entry else ()
    targets = [*new_values, *cleared_fields]
    if (
        not targets
        or len(set(targets)) < len(targets)
        or not set(targets) <= set(CORRECTED_FIELDS)
    ):
        raise ValueError(
            f"it must set or clear some of {', '.join(CORRECTED_FIELDS)}, each once"
        )
    if not all(isinstance(value, str) for value in new_values.values()):
        raise ValueError("it may only set texts")
    return Rule(
        conditions,
        "all" in entry,
        (*new_values.items(), *((field, None) for field in cleared_fields)),
    )


def _parse_condition(name: str, value: Any) -> Condition:
    field, _, operator = name.partition("_")
    if field not in (*CORRECTED_FIELDS, "referrer") or operator not in (
        HAS,
        IS,
        MISSING,
    ):
        raise ValueError(f"it has the unknown test {name!r}")
    if operator == MISSING and value is not True:
        raise ValueError(f"{name} can only be true")
    return Condition(
        field, operator, () if operator == MISSING else _parse_strings(value)
    )


def _table(value: Any) -> Mapping[str, Any]:
    if not isinstance(value, Mapping) or not value:
        raise ValueError(f"{value!r} is not a table with entries")
    return value


def _parse_strings(value: Any) -> tuple[str, ...]:
    items = value if isinstance(value, list) else [value]
    if not items or not all(isinstance(item, str) for item in items):
        raise ValueError(f"{value!r} is neither a text nor a list of texts")
    return tuple(items)
