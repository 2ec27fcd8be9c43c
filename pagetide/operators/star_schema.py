"""Transforms reports into a star schema with a page dimension and four fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    greatest,
    lit,
    zeroifnull,
)

from pagetide.functions.titles import stripped_title
from pagetide.operators.joins import Lookup, null_safe_join, union_by_name
from pagetide.operators.ordering import with_position
from pagetide.operators.pages import most_viewed_per_title
from pagetide.settings import Site
from pagetide.sources import schemas

_FACT_UNION_ORDER = (
    "traffic_all",
    "traffic_social",
    "traffic_geography",
    "referrals_media",
)


def find_new_pages(catalog: DataFrame, dimension: DataFrame, site: Site) -> DataFrame:
    """Return one catalog row for each stripped title that is missing from the dimension.

    The anti join is null-safe; otherwise every load would insert a page with a null title again.
    """
    candidates = most_viewed_per_title(
        catalog.withColumn("page_title", stripped_title(site))
    )
    new_pages = null_safe_join(
        candidates,
        dimension.select("page_title").distinct(),
        ["page_title"],
        "left_anti",
    )
    return new_pages.select("page_title", "page_url", "page_type", "icon")


def assign_surrogate_keys(new_pages: DataFrame, max_page_id: int) -> DataFrame:
    """Convert `new_pages` to dimension rows with sequential IDs in title order, starting at `max_page_id` + 1."""
    pages_with_ids = with_position(new_pages, "page_title").withColumn(
        "page_id", col("position") + max_page_id
    )
    return pages_with_ids.select(*schemas.DIM_PAGES.names)


def page_ids(dimension: DataFrame) -> Lookup:
    """Build a lookup of the dimension's page IDs and titles."""
    return Lookup.of(dimension.select("page_id", "page_title"))


def fact_rows(
    fact_name: str, report_df: DataFrame, page_lookup: Lookup, date_added: date | Column
) -> DataFrame:
    """Convert each report row to one fact row per page with a matching title, dropping unmatched rows."""
    joined = page_lookup.attach(report_df, "page_title").withColumn(
        "date_added", lit(date_added)
    )
    return joined.select(*schemas.FACTS[fact_name].names)


def high_water_mark(traffic_all: DataFrame) -> DataFrame:
    """Return one row whose `mark` is the date of the last complete load, or null if there was none."""
    return traffic_all.agg(F.max("date_added").alias("mark"))


def load_window(traffic_all: DataFrame, run_date: date) -> DataFrame:
    """Return one row with the date range to load, from the high-water mark to the day before `run_date`."""
    run_date_col = lit(run_date)
    return high_water_mark(traffic_all).select(
        run_date_col.alias("run_date"),
        col("mark").alias("start_date"),
        date_sub(run_date_col, 1).alias("end_date"),
        greatest(datediff(run_date_col, "mark"), lit(0)).alias("days"),
    )


def union_facts(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four fact tables, filling missing columns with null. `fact` names each row's source table."""
    all_facts = union_by_name(
        facts[name].select(lit(name).alias("fact"), "*") for name in _FACT_UNION_ORDER
    )
    return all_facts.select(
        *(name for name in all_facts.columns if name != "date_added"), "date_added"
    )


def fact_measures(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Select the table name, page ID, dates and primary `measure` of every fact row."""
    return union_by_name(
        fact_df.select(
            lit(name).alias("fact"),
            "page_id",
            "event_date",
            "date_added",
            col(schemas.FACT_MEASURES[name]).cast("double").alias("measure"),
        )
        for name, fact_df in facts.items()
    )


def control_totals(facts: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Compute each fact table's row count, distinct page count and measure total by `keys`, for load reconciliation."""
    return (
        fact_measures(facts)
        .groupBy("fact", *keys)
        .agg(*_row_counts(), F.sum("measure").alias("total"))
    )


def summarize_facts(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, latest event date and measure total of each fact table, including empty ones."""
    return union_by_name(
        fact_df.agg(
            lit(name).alias("fact"),
            count("*").alias("row_count"),
            F.max("event_date").alias("last_date"),
            zeroifnull(F.sum(col(schemas.FACT_MEASURES[name]).cast("double"))).alias(
                "total"
            ),
        )
        for name, fact_df in facts.items()
    )


def inventory(
    dimension: DataFrame, facts: Mapping[str, DataFrame], group_col: str = "date_added"
) -> DataFrame:
    """Return control totals per stored load or per `event_date`, plus one row for the dimension."""
    fact_totals = control_totals(facts, group_col).withColumnRenamed(
        "fact", "table_name"
    )
    return union_by_name(
        [
            fact_totals,
            dimension.agg(lit("dim_pages").alias("table_name"), *_row_counts()),
        ]
    )


def _row_counts() -> tuple[Column, Column]:
    return count("*").alias("row_count"), count_distinct("page_id").alias("pages")


def totals_by_title(dimension: DataFrame, facts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, event date range, latest load date and measure total by fact table and page title."""
    return (
        page_ids(dimension)
        .attach(fact_measures(facts), "page_id")
        .groupBy("fact", "page_title")
        .agg(
            count("*").alias("row_count"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.max("date_added").alias("date_added"),
            F.sum("measure").alias("total"),
        )
    )


def last_load(facts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each fact table's rows from the last complete load, including duplicates."""
    watermark = high_water_mark(facts[schemas.WATERMARK_FACT]).first().mark
    return {
        name: fact_df.filter(col("date_added") == lit(watermark))
        for name, fact_df in facts.items()
    }
