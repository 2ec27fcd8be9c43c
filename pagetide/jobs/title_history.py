"""Maintains SCD Type 2 title history per URL. The warehouse keys pages by title, so a rename splits their traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    trunc,
    zeroifnull,
)

from pagetide.operators import pages
from pagetide.operators.joins import union_by_name
from pagetide.settings import Site
from pagetide.sources import scratch
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.schemas import DATE, INT, TEXT, schema

TITLE_VERSION_SCHEMA = schema(
    page_url=TEXT,
    version=INT,
    page_title=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    last_seen=DATE,
    month=DATE,
)


class TitleHistory:
    """One row per URL and title version. A version lasts until the title changes; days without views do not close it.

    The table is partitioned by the month of `valid_from`, so partitions with only closed versions are not rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, site: Site):
        self._table = PartitionedTable(
            spark,
            folder,
            TITLE_VERSION_SCHEMA,
            "month",
            sort_by=["page_url", "version"],
        )
        self._site = site

    def merge(self, hits: DataFrame) -> None:
        """Merge complete days of hits, oldest first. Days on or before a URL's last merged day are skipped."""
        current_versions = self._table.read().filter(col("valid_to").isNull())
        changes = scratch.save(
            _extend_versions(current_versions, pages.daily_titles(hits, self._site))
        )
        self._table.upsert(
            changes.withColumn("month", trunc("valid_from", "month")),
            ["page_url", "version"],
        )

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is the start date of the next version, or null for the current one."""
        return self._table.read().drop("last_seen", "month")


def _extend_versions(current_versions: DataFrame, daily_titles: DataFrame) -> DataFrame:
    """Return the current and new versions of URLs with new days. Rows per URL are bounded by the number of days."""
    url_window = Window.partitionBy("page_url")
    event_date = col("event_date")
    is_stored = col("version").isNotNull()
    is_new = coalesce(event_date > F.max("last_seen").over(url_window), lit(True))
    title_changed = ~is_stored & ~col("page_title").eqNullSafe(
        lag("page_title").over(url_window.orderBy(event_date))
    )
    version = zeroifnull(F.max("version").over(url_window)) + count_if("renamed").over(
        url_window.orderBy(event_date)
    )
    return (
        union_by_name(
            [current_versions.withColumn("event_date", col("last_seen")), daily_titles]
        )
        .withColumn("is_new", is_new)
        .filter(is_stored | col("is_new"))
        .withColumns(
            {"renamed": title_changed, "has_news": bool_or("is_new").over(url_window)}
        )
        .filter("has_news")
        .withColumn("version", version.cast("int"))
        .groupBy("page_url", "version", "page_title")
        .agg(
            F.min(coalesce("valid_from", event_date)).alias("valid_from"),
            F.max(event_date).alias("last_seen"),
        )
        .withColumn("valid_to", lead("valid_from").over(url_window.orderBy("version")))
    )
