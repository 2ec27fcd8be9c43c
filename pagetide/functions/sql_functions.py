"""Expose a site's rules as SQL UDFs.

Spark inlines SQL UDFs into the calling query's plan, so they run as compiled code and support
predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pagetide.functions.attribution import UNPREFIXED_SCOPE, build_correction_sql
from pagetide.functions.text import sql_literal
from pagetide.settings import Site

_ATTRIBUTION_PARAMS = (
    "source STRING, medium STRING, channel STRING, page_referrer STRING"
)


def register_sql_functions(spark: SparkSession, site: Site, prefix: str = "") -> None:
    """Create or replace these session-scoped functions. Use `prefix` to avoid name collisions between sites.

    - `stripped_title(title)`: the title without the site's suffix.
    - `referrer_host(referrer)`: the host used to detect self-referrals.
    - `corrected_source`, `corrected_medium` and `corrected_channel`, each taking `(source, medium, channel,
      page_referrer)`: the field after applying the site's attribution rules.
    - `minutes_and_seconds(seconds)`: a duration formatted as `m:ss`.
    """
    if not f"{prefix}_".isidentifier():
        raise ValueError(f"{prefix!r} can't begin the name of a function.")
    definitions = {
        "stripped_title(title STRING)": f"replace(title, {sql_literal(site.title_suffix)}, '')",
        "referrer_host(referrer STRING)": "substring_index(substring_index(referrer, 'https://', -1), '/', 1)",
        **{
            f"corrected_{field}({_ATTRIBUTION_PARAMS})": build_correction_sql(
                field, site.rules, UNPREFIXED_SCOPE
            )
            for field in UNPREFIXED_SCOPE
        },
        "minutes_and_seconds(seconds DOUBLE)": (
            "string(floor(seconds / 60)) || ':' || lpad(string(int(bround(pmod(seconds, 60)))), 2, '0')"
        ),
    }
    for signature, body in definitions.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {prefix}{signature} RETURNS STRING RETURN {body}"
        )
