"""Independent reference implementations in DuckDB SQL, which the tests validate the Spark queries against.

`NAME.sql` implements the query of that name for the example settings, over views named after the input tables. An
`$other` placeholder expands to `other.sql` as a subquery. The statements prioritize readability over performance.
"""

from __future__ import annotations

from html.entities import name2codepoint
from importlib import resources
from importlib.resources.abc import Traversable
from string import Template

NAMED_ENTITIES = "FROM (VALUES {}) AS named(entity, code)".format(
    ", ".join(
        f"('&{name};', {code})"
        for name, code in {**name2codepoint, "apos": ord("'")}.items()
    )
)


def _sql_file(name: str) -> Traversable:
    return resources.files(__name__) / f"{name}.sql"


def _subquery(name: str) -> str:
    if name == "named_entities":
        return NAMED_ENTITIES
    if name == "second_site_acquisition":
        return (
            statement("acquisition")
            .replace("example.org", "atlas.example")
            .replace(" - Example", " - Atlas")
        )
    return statement(name)


def has_statement(name: str) -> bool:
    """Return whether the named query has reference SQL. Estimates and fitted models have none."""
    return _sql_file(name).is_file()


def statement(name: str) -> str:
    """Render the named query as a self-contained SQL statement, with its subqueries inlined."""
    template = Template(_sql_file(name).read_text(encoding="utf-8"))
    return template.substitute(
        {ref: f"(\n{_subquery(ref)})" for ref in template.get_identifiers()}
    )
