"""Aggregates hits into reports with arbitrary metrics and dimensions, counting each hit once.

Trackers deliver some hits more than once, as exact duplicates. Deduplication is the largest shuffle in most
reports, so it is limited to the columns a report needs and the hits that contribute to one of its sums.
It is skipped for hits that are known to be unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from pagetide.functions.attribution import CONVERSION_SCOPE, SESSION_SCOPE
from pagetide.functions.events import has_event_date
from pagetide.functions.text import any_of
from pagetide.functions.times import DateRange
from pagetide.operators import metrics
from pagetide.operators.joins import Lookup, BloomFilter
from pagetide.operators.metrics import Metric
from pagetide.settings import Site

PAGE_DAY = ("page_title", "event_date")
SESSION_ORIGIN = (
    *PAGE_DAY,
    SESSION_SCOPE.source,
    SESSION_SCOPE.medium,
    "page_referrer",
    SESSION_SCOPE.channel,
)
CONVERSION_ORIGIN = (
    *PAGE_DAY,
    CONVERSION_SCOPE.source,
    CONVERSION_SCOPE.medium,
    "page_referrer",
    CONVERSION_SCOPE.channel,
)

_UNIQUE_METADATA_KEY = "pagetide.unique"
_DUPLICATE_FLAG_COLUMN = "_may_repeat"


def declare_unique(hits: DataFrame) -> DataFrame:
    """Mark `event_id` as unique in the column metadata so that reports skip deduplication."""
    return hits.withMetadata("event_id", {_UNIQUE_METADATA_KEY: True})


def _are_unique(hits: DataFrame) -> bool:
    return hits.schema["event_id"].metadata.get(_UNIQUE_METADATA_KEY, False)


def flag_duplicates(hits: DataFrame) -> DataFrame:
    """Eagerly count ids and flag possible duplicates, so reports can pre-aggregate unique hits before the shuffle."""
    return (
        hits
        if _are_unique(hits)
        else BloomFilter.of_repeats([hits], "event_id").flag(
            hits, "event_id", _DUPLICATE_FLAG_COLUMN
        )
    )


def has_duplicate_flag(hits: DataFrame) -> bool:
    """Check whether `hits` has the flag column added by `flag_duplicates`."""
    return _DUPLICATE_FLAG_COLUMN in hits.columns


def hit_dedup_key(hits: DataFrame) -> Column:
    """Return the deduplication key: `event_id`, or null for hits that are known to be unique."""
    if has_duplicate_flag(hits):
        return when(col(_DUPLICATE_FLAG_COLUMN), col("event_id"))
    return lit(None).cast("long") if _are_unique(hits) else col("event_id")


def deduplicate_hits(hits: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id` and the given columns, deduplicated to one row per hit."""
    projected = hits.select("event_id", *columns)
    return projected if _are_unique(hits) else declare_unique(projected.distinct())


def report(
    hits: DataFrame,
    dimensions: Sequence[Column | str],
    metric_specs: Sequence[Metric],
    *,
    dates: DateRange | None = None,
    titles: Lookup | None = None,
) -> DataFrame:
    """Group hits by `dimensions` and compute exact metrics. Groups whose metrics are all zero are retained.

    Args:
        dates: Include only hits in this date range.
        titles: Include only hits whose raw title matches a `page_title` in this lookup.
    """
    if dates is not None:
        hits = hits.filter(dates.covers())
    if titles is not None:
        hits = titles.restrict(hits, "page_title")

    columns = [
        *dimensions,
        *(metric.value.alias(metric.name) for metric in metric_specs),
    ]
    additive_values = [
        metric.value for metric in metric_specs if not metric.is_distinct
    ]
    if additive_values and not _are_unique(hits):
        dedup_key = when(
            any_of(value != 0 for value in additive_values), col("event_id")
        )
        df = _deduplicate_and_preaggregate(
            hits,
            columns,
            dedup_key,
            [metric.name for metric in metric_specs if not metric.is_distinct],
        )
    else:
        df = hits.select(*columns)
    aggregates = (
        replace(metric, value=col(metric.name)).aggregate() for metric in metric_specs
    )
    return df.groupBy(*df.columns[: len(dimensions)]).agg(*aggregates)


def _deduplicate_and_preaggregate(
    hits: DataFrame,
    columns: Sequence[Column | str],
    dedup_key: Column,
    sum_cols: list[str],
) -> DataFrame:
    """Deduplicate on `columns` and `dedup_key`, pre-aggregating `sum_cols` for known-unique hits with equal values."""
    if not has_duplicate_flag(hits):
        return hits.select(*columns, dedup_key.alias("_identity")).distinct()
    df = hits.select(
        *columns,
        when(col(_DUPLICATE_FLAG_COLUMN), dedup_key).alias("_identity"),
        _DUPLICATE_FLAG_COLUMN,
    )
    grouped = df.groupBy(*df.columns).agg(
        when(col(_DUPLICATE_FLAG_COLUMN), 1).otherwise(count("*")).alias("_times")
    )
    return grouped.withColumns({name: col(name) * col("_times") for name in sum_cols})


def sum_by(df: DataFrame, keys: Sequence[Column | str], *measures: str) -> DataFrame:
    """Sum a report's measures at a coarser grain, keeping their names."""
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))


def session_source_report(
    hits: DataFrame, dates: DateRange | None = None, titles: Lookup | None = None
) -> DataFrame:
    """Count sessions and views by page, day and uncorrected origin. A session counts in every group it has hits in."""
    metric_specs = [metrics.sessions(), metrics.page_views()]
    return report(
        hits.filter(has_event_date()),
        SESSION_ORIGIN,
        metric_specs,
        dates=dates,
        titles=titles,
    )


def conversion_source_report(hits: DataFrame, site: Site) -> DataFrame:
    """Count form submissions and downloads by page, day and uncorrected conversion-scoped origin."""
    return report(
        hits.filter(has_event_date()),
        CONVERSION_ORIGIN,
        [metrics.form_submissions(site), metrics.downloads(site)],
    )
