"""Correct the source, medium and channel of misattributed traffic using a site's ordered rules.

Each rule sees the output of the previous rules, so nested conditionals would double the expression size with every
rule. Because rules only assign constants, earlier rules can leave a row in only a few states. Small groups of rules
are therefore compiled into state transition tables, which map the current state and the condition results on the
reported values to the next state. Each condition appears only once in the expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from pagetide.functions.text import contains_sql, sql_literal, text_contains_any
from pagetide.rules import HAS, MISSING, Condition, Rule
from pagetide.settings import Site

SOCIAL = "social"
EMAIL = "email"
REFERRAL = "referral"
UNASSIGNED = "Unassigned"

# The (field, value) pairs assigned by the rules applied so far.
_RuleState = frozenset[tuple[str, str | None]]
# Once a lookup table exceeds this size, the next rule starts a new one.
_MAX_LOOKUP_ENTRIES = 128


class AttributionScope(NamedTuple):
    """Names of the source, medium and channel columns used for attribution."""

    source: str
    medium: str
    channel: str


SESSION_SCOPE = AttributionScope("session_source", "session_medium", "session_channel")
CONVERSION_SCOPE = AttributionScope("conv_source", "conv_medium", "conv_channel")
UNPREFIXED_SCOPE = AttributionScope("source", "medium", "channel")


def corrected_source(site: Site, scope: AttributionScope = SESSION_SCOPE) -> Column:
    """Apply the site's rules to the source. By default, social network hosts are normalized to the network name."""
    return _apply_corrections("source", site.rules, scope).alias("source")


def corrected_medium(site: Site, scope: AttributionScope = SESSION_SCOPE) -> Column:
    """Apply the site's rules to the medium. By default, social and email traffic map to `social` and `email`."""
    return _apply_corrections("medium", site.rules, scope).alias("medium")


def corrected_channel(site: Site, scope: AttributionScope = SESSION_SCOPE) -> Column:
    """Apply the site's rules to the channel. By default, it follows a corrected medium and is null if the medium is."""
    return _apply_corrections("channel", site.rules, scope).alias("channel")


def is_assigned(channel: Column) -> Column:
    """Check whether a channel is shown on the dashboard, meaning it is neither null nor `Unassigned`."""
    # Spark pushes this predicate down to the scan, inlining the correction for every reference to `channel`. A separate
    # null check would add another copy and make the generated method too large for the JVM to compile.
    return coalesce(channel, lit(UNASSIGNED)) != UNASSIGNED


@cache
def _apply_corrections(
    field: str, rules: tuple[Rule, ...], scope: AttributionScope
) -> Column:
    return expr(build_correction_sql(field, rules, scope))


def build_correction_sql(
    field: str, rules: Sequence[Rule], scope: AttributionScope
) -> str:
    """Build a SQL expression that applies the rules to `field`, using the scope's columns and `page_referrer`."""
    input_columns = {**scope._asdict(), "referrer": "page_referrer"}
    # `index_sql` computes a row's index into `transitions`, which holds its state after the rules applied so far.
    transitions: list[_RuleState] = [frozenset()]
    index_sql = "0"
    for rule in _get_relevant_rules(field, rules):
        if len(transitions) > _MAX_LOOKUP_ENTRIES:
            states = list(dict.fromkeys(transitions))
            index_sql, transitions = (
                _build_lookup_sql(
                    index_sql, [states.index(state) for state in transitions]
                ),
                states,
            )
        for bit, condition in enumerate(reversed(rule.conditions)):
            index_sql += f" + if({_build_condition_sql(condition, input_columns[condition.field])}, {len(transitions) << bit}, 0)"
        outcomes = product([False, True], repeat=len(rule.conditions))
        transitions = [
            _apply_rule(rule, state, outcome)
            for outcome in outcomes
            for state in transitions
        ]

    assignments = [dict(state) for state in transitions]
    constants = list(
        dict.fromkeys(values[field] for values in assignments if field in values)
    )
    elt_indices = [
        constants.index(values[field]) + 2 if field in values else 1
        for values in assignments
    ]
    return f"elt({', '.join([_build_lookup_sql(index_sql, elt_indices), input_columns[field], *map(sql_literal, constants)])})"


def _get_relevant_rules(field: str, rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules that affect `field`, either directly or through the conditions of a later relevant rule."""
    required_fields, relevant_rules = {field}, []
    for rule in reversed(rules):
        if required_fields & dict(rule.effects).keys():
            required_fields |= {condition.field for condition in rule.conditions}
            relevant_rules.append(rule)
    return relevant_rules[::-1]


def _apply_rule(
    rule: Rule, state: _RuleState, reported_outcomes: Sequence[bool]
) -> _RuleState:
    """Return the state after applying a rule, given the results of its conditions on the reported values."""
    values = dict(state)
    conditions_met = [
        (
            _evaluate_condition(condition, values[condition.field])
            if condition.field in values
            else outcome
        )
        for condition, outcome in zip(rule.conditions, reported_outcomes)
    ]
    applies = all(conditions_met) if rule.needs_all else any(conditions_met)
    return frozenset((values | dict(rule.effects)).items()) if applies else state


def _build_condition_sql(condition: Condition, column: str) -> str:
    """Build a SQL predicate that is true when the condition is met, and false or null otherwise."""
    if condition.kind == MISSING:
        return f"{column} IS NULL"
    if condition.kind == HAS:
        return " OR ".join(contains_sql(column, text) for text in condition.texts)
    return f"{column} IN ({', '.join(map(sql_literal, condition.texts))})"


def _evaluate_condition(condition: Condition, value: str | None) -> bool:
    if condition.kind == MISSING:
        return value is None
    return (
        text_contains_any(value, *condition.texts)
        if condition.kind == HAS
        else value in condition.texts
    )


def _build_lookup_sql(index_sql: str, table: list[int]) -> str:
    return f"get(from_json('{table}', 'array<int>'), {index_sql})"
