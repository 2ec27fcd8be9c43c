"""Processes pre-aggregated exports from a reporting service, for historical periods without event data."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from pagetide.functions.attribution import (
    CONVERSION_SCOPE,
    UNPREFIXED_SCOPE,
    SESSION_SCOPE,
    AttributionScope,
    corrected_channel,
)
from pagetide.operators import traffic
from pagetide.operators.joins import union_by_name
from pagetide.operators.ordering import top_n_per_group
from pagetide.operators.reports import PAGE_DAY
from pagetide.settings import Site

# Attribution columns for each report that is pulled repeatedly.
REPORT_SCOPES = {"session": SESSION_SCOPE, "conversion": CONVERSION_SCOPE}
ENGAGEMENT_METRICS = ("page_views", "total_users", "engagement_seconds")

_SKIPPED_LINE = r"\A(?:\z|#|pageTitle,date,)"
_DATA_LINE = r'\A(?:"(?:[^"]++|"")*+"|[^",]*+),[0-9]{8}(?:,[0-9]{1,18}){3}\z'
_EARLIEST_DATE = date(1900, 1, 1)


def union_scopes(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the reports, with the report name in `scope` and attribution in `source`, `medium` and `channel`."""
    return union_by_name(
        df.select(lit(name).alias("scope"), "*").withColumnsRenamed(
            dict(zip(REPORT_SCOPES[name], UNPREFIXED_SCOPE))
        )
        for name, df in reports.items()
    )


def get_latest_rows(report_rows: DataFrame, scope: AttributionScope) -> DataFrame:
    """Return the latest version of each report row by pull timestamp, breaking ties by delivery order."""
    dimensions = [*PAGE_DAY, *scope, "page_referrer"]
    return top_n_per_group(
        report_rows, dimensions, [desc("pulled_ts"), desc("row_id")], 1
    ).drop("position")


def parse_engagement_lines(lines: DataFrame) -> DataFrame:
    """Parse the engagement report's raw CSV lines into typed columns and assign each line a `status`.

    Blank, comment and header lines are `skipped`, and malformed lines are `rejected`; both have null fields.
    Among valid lines with the same title and date, the last is `accepted` and the others are `replaced`.
    """
    line = col("raw_line")
    # Only the title can contain commas, so take the other four fields from the end of the line.
    trailing_fields = substring_index(line, ",", -4)
    with_fields = lines.withColumn(
        "_cells",
        when(
            ~line.rlike(_SKIPPED_LINE) & line.rlike(_DATA_LINE),
            split(trailing_fields, ","),
        ),
    )
    parsed_date = regexp_replace(
        col("_cells")[0], r"(....)(..)(..)", "$1-$2-$3"
    ).try_cast("date")
    with_date = with_fields.withColumn(
        "event_date", when(parsed_date >= _EARLIEST_DATE, parsed_date)
    )

    is_valid = col("event_date").isNotNull()
    raw_title = left(line, length(line) - length(trailing_fields) - 1)
    unquoted_title = replace(
        regexp_replace(raw_title, r'\A"|"\z', ""), lit('""'), lit('"')
    )
    parsed = with_date.select(
        *lines.columns,
        when(is_valid, unquoted_title).alias("page_title"),
        "event_date",
        *(
            when(is_valid, col("_cells")[i].cast("long")).alias(name)
            for i, name in enumerate(ENGAGEMENT_METRICS, 1)
        ),
    )

    latest_lines = (
        parsed.groupBy(*PAGE_DAY)
        .agg(F.max("line_id").alias("line_id"))
        .select("line_id", lit(True).alias("_last"))
    )
    status = (
        when(line.rlike(_SKIPPED_LINE), "skipped")
        .when(~is_valid, "rejected")
        .when(col("_last"), "accepted")
        .otherwise("replaced")
    )
    return (
        parsed.join(latest_lines, "line_id", "left")
        .withColumn("status", status)
        .drop("_last")
    )


def exported_acquisition(
    sessions: DataFrame, conversions: DataFrame, site: Site
) -> DataFrame:
    """Build the acquisition report from the latest rows of the two exports, treating null measures as 0."""

    def select_measures(
        df: DataFrame, scope: AttributionScope, *measures: str
    ) -> DataFrame:
        return (
            df.dropna(subset=PAGE_DAY)
            .select(*PAGE_DAY, corrected_channel(site, scope), *measures)
            .fillna(0)
        )

    session_counts = select_measures(sessions, SESSION_SCOPE, "sessions")
    conversion_counts = select_measures(
        conversions, CONVERSION_SCOPE, "downloads", "form_submissions"
    )
    return traffic.acquisition(union_by_name([session_counts, conversion_counts]), site)


def exported_traffic(
    sessions: DataFrame, conversions: DataFrame, engagement: DataFrame, site: Site
) -> DataFrame:
    """Build the dashboard's long-format traffic table from the latest rows of the three exports."""
    acquisition = exported_acquisition(sessions, conversions, site)
    return traffic.all_traffic(acquisition, traffic.page_metrics(engagement, site))
