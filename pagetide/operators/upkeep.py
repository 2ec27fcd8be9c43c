"""Data quality checks, repairs and attribute refreshes for the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from pagetide.functions.text import any_of
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.operators.ordering import top_n_per_group
from pagetide.operators.pages import page_schema_metadata
from pagetide.operators.reports import sum_by
from pagetide.operators.star_schema import high_water_mark
from pagetide.operators.traffic import OUTLET_COLUMNS
from pagetide.settings import Site
from pagetide.sources import schemas


def _content_columns(fact: DataFrame) -> list[str]:
    return [name for name in fact.columns if name != "date_added"]


def _count_duplicates_by_page(fact_name: str, fact: DataFrame) -> DataFrame:
    """Count rows and duplicates by page and load, treating one copy from the latest load as the original."""
    versions = fact.groupBy(*fact.columns).agg(count("*").alias("row_count"))
    is_latest = col("date_added") == F.max("date_added").over(
        Window.partitionBy(*_content_columns(fact))
    )
    counts = versions.withColumn(
        "repeated_rows", col("row_count") - is_latest.cast("long")
    )
    return sum_by(
        counts,
        [lit(fact_name).alias("fact"), "date_added", "page_id"],
        "row_count",
        "repeated_rows",
    )


def _page_ambiguity(dimension: DataFrame) -> DataFrame:
    """Return every page id, flagged as `ambiguous` if another id has the same title."""
    duplicate_titles = Lookup.of(
        dimension.groupBy("page_title").count().filter("count > 1")
    )
    return duplicate_titles.flag(
        dimension.select("page_id", "page_title"), "page_title", "ambiguous"
    ).drop("page_title")


def warehouse_audit(dimension: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphan, ambiguous and duplicate rows by fact table and load, and flag loads past the high-water mark."""
    by_page = union_by_name(
        _count_duplicates_by_page(name, fact) for name, fact in facts.items()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("row_count")).otherwise(0))

    watermark = high_water_mark(facts[schemas.WATERMARK_FACT]).scalar()
    return (
        by_page.join(_page_ambiguity(dimension), "page_id", "left")
        .groupBy("fact", "date_added")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_rows_where(col("ambiguous").isNull()).alias("orphan_rows"),
            count_rows_where(col("ambiguous")).alias("ambiguous_rows"),
            F.sum("repeated_rows").alias("repeated_rows"),
        )
        .withColumn("unfinished", coalesce(col("date_added") > watermark, lit(True)))
    )


def missing_load_days(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Find date gaps between each fact table's first and last day, and flag those missing from all fact tables."""
    days = union_by_name(
        fact.select(lit(name).alias("fact"), "event_date")
        for name, fact in facts.items()
    )
    # The rollup adds the union of all facts' dates. A gap is missing everywhere only if the union has the same gap.
    loaded_dates = (
        days.distinct()
        .rollup("event_date", "fact")
        .count()
        .filter(col("event_date").isNotNull())
    )
    next_date = lead("event_date").over(
        Window.partitionBy("fact").orderBy("event_date")
    )
    gaps = loaded_dates.select(
        "fact",
        date_add("event_date", 1).alias("first_date"),
        date_sub(next_date, 1).alias("last_date"),
        (datediff(next_date, "event_date") - 1).alias("days"),
    ).filter(col("days") > 0)
    missing_everywhere = bool_or(col("fact").isNull()).over(
        Window.partitionBy("first_date", "last_date")
    )
    return gaps.withColumn("missing_everywhere", missing_everywhere).filter(
        col("fact").isNotNull()
    )


def repair_fact(fact: DataFrame, watermark: date | None) -> DataFrame:
    """Drop rows added after the high-water mark and deduplicate the rest, keeping the latest `date_added`."""
    committed = (
        fact if watermark is None else fact.filter(col("date_added") <= watermark)
    )
    return committed.groupBy(*_content_columns(fact)).agg(
        F.max("date_added").alias("date_added")
    )


def duplicate_title_ids(dimension: DataFrame) -> DataFrame:
    """Map each `page_id` with a duplicate title to that title's smallest id, `kept_id`."""
    by_title = dimension.groupBy("page_title").agg(
        F.min("page_id").alias("kept_id"), count("*").alias("ids")
    )
    return (
        Lookup.of(by_title.filter("ids > 1"))
        .attach(dimension, "page_title")
        .select("page_id", "kept_id")
    )


def with_merged_pages(fact: DataFrame, id_mapping: Lookup) -> DataFrame:
    """Remap duplicate pages' fact rows to `kept_id`, deduplicating rows that a load wrote under multiple ids.

    A single id can have legitimate identical rows, so each row keeps its maximum occurrence count across the ids.
    """
    other_columns = fact.drop("page_id").columns
    remapped = (
        id_mapping.attach(fact, "page_id")
        .groupBy("kept_id", *fact.columns)
        .count()
        .groupBy(col("kept_id").alias("page_id"), *other_columns)
        .agg(F.max("count").alias("count"))
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )
    return id_mapping.attach(fact, "page_id", how="left_anti").unionByName(remapped)


def _update_by_key(
    target: DataFrame, source: DataFrame, key: str, unmatched_action: str
) -> DataFrame:
    """Update `target` rows from the `source` row with the same key, recording the outcome in `action`."""
    columns = source.drop(key).columns
    updates = source.select(
        key,
        lit(True).alias("found"),
        *(col(name).alias(f"new_{name}") for name in columns),
    )
    is_unmatched = col("found").isNull()
    has_changed = any_of(~col(f"new_{name}").eqNullSafe(col(name)) for name in columns)
    action = (
        when(is_unmatched, unmatched_action)
        .when(has_changed, "updated")
        .otherwise("unchanged")
    )
    values = {
        name: when(is_unmatched, col(name)).otherwise(col(f"new_{name}"))
        for name in columns
    }
    joined = Lookup.of(updates).attach(target, key, how="left")
    return joined.withColumns({**values, "action": action}).select(
        *target.columns, "action"
    )


def refresh_page_attributes(
    dimension: DataFrame, snapshots: DataFrame, site: Site
) -> DataFrame:
    """Update each page's type and icon from its current HTML, adding `old_page_type` and `action`."""
    relevant_snapshots = Lookup.of(dimension.select("page_url")).thin_out(
        snapshots, "page_url"
    )
    current = page_schema_metadata(relevant_snapshots, site).select(
        "page_url", "page_type", "icon"
    )
    return _update_by_key(
        dimension.withColumn("old_page_type", col("page_type")),
        current,
        "page_url",
        "not_fetched",
    )


def refresh_media_outlets(referrals_media: DataFrame, outlets: DataFrame) -> DataFrame:
    """Update the media fact table with each source's current outlet (the first in sort order), adding `action`."""
    first_outlets = top_n_per_group(
        outlets,
        ["session_source"],
        [asc_nulls_last(name) for name in OUTLET_COLUMNS],
        1,
    )
    current = first_outlets.select(
        col("session_source").alias("source"), *OUTLET_COLUMNS
    )
    return _update_by_key(referrals_media, current, "source", "unlisted")
