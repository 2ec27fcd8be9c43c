"""Star schema tables in the Spark catalog, bucketed so that joins on `page_id` avoid a shuffle."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from pagetide.session import run_concurrently
from pagetide.sources import files, schemas

BUCKETS = 16
_BUCKETS_MARKER_PREFIX = "_buckets_"


class SqlTables:
    """`dim_pages` and the four fact tables in `folder`, registered as `database.name`. Use one database per folder.

    All five are bucketed and sorted by `page_id`, so each task joins one fact bucket to the matching dimension bucket.
    `buckets` therefore sets the join parallelism; aim for about 1 GB of the largest fact table per bucket. Fact tables
    have few rows per page and day, so no single page skews a bucket. The tables are a serving copy for dashboards:
    updates are not atomic across tables, and retrying a failed call restores consistency.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str = "pagetide",
        buckets: int = BUCKETS,
    ):
        if not database.isidentifier() or buckets < 1:
            raise ValueError(
                "Tables need a plain name for their database, and at least one bucket."
            )
        self.spark, self.database = spark, database
        self._folder = files.qualify_path(spark, folder)
        self._buckets = buckets
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
            {"folder": self._folder},
        )

    def table(self, name: str) -> DataFrame:
        """Read a star schema table from the catalog."""
        return self.spark.table(f"{self.database}.{name}")

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the named tables with the given DataFrames."""
        run_concurrently(
            self.spark,
            lambda name: self._replace(name, tables[name], self._buckets),
            tables,
        )

    def update(self, tables: Mapping[str, DataFrame]) -> None:
        """Sync the named tables with the given DataFrames, incrementally where possible.

        Fact table loads, identified by `date_added`, are compared by row count and checksum. New loads are appended
        without touching existing files. Any other difference triggers a full overwrite of that table.
        """
        self.register()
        run_concurrently(
            self.spark, lambda name: self._update(name, tables[name]), tables
        )

    def register(self) -> SqlTables:
        """Register the tables stored in the folder if they are missing from the session catalog."""
        for name in schemas.STAR_SCHEMA:
            if buckets := self._stored_buckets(name):
                columns = ", ".join(
                    f"{field.name} {field.dataType.simpleString()}"
                    for field in schemas.TABLES[name]
                )
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({columns}) USING parquet "
                    f"CLUSTERED BY (page_id) SORTED BY (page_id) INTO {buckets} BUCKETS LOCATION :path",
                    {"path": self._path(name)},
                )
                self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self

    def _update(self, name: str, df: DataFrame) -> None:
        buckets = self._stored_buckets(name)
        if not buckets:
            return self._replace(name, df, self._buckets)
        source_checksums = _checksums(name, df)
        target_checksums = _checksums(name, self.table(name))
        if (
            not target_checksums.items() <= source_checksums.items()
            or not target_checksums
        ):
            self._replace(name, df, buckets)
        elif new_load_dates := sorted(
            source_checksums.keys() - target_checksums.keys()
        ):
            self._write(
                name,
                df.filter(col("date_added").isin(new_load_dates)),
                buckets,
                "append",
            )

    def _replace(self, name: str, df: DataFrame, buckets: int) -> None:
        self._write(name, df, buckets, "overwrite")
        # Store the bucket count with the data, because a wrong count would silently drop rows from joins.
        files.touch(self.spark, f"{self._path(name)}/{_BUCKETS_MARKER_PREFIX}{buckets}")

    def _write(self, name: str, df: DataFrame, buckets: int, mode: str) -> None:
        # Repartitioning uses the same hash as bucketing, so each task writes one file instead of one per bucket.
        bucketed_df = df.select(*schemas.TABLES[name].names).repartition(
            buckets, "page_id"
        )
        writer = (
            bucketed_df.write.bucketBy(buckets, "page_id")
            .sortBy("page_id")
            .option("path", self._path(name))
        )
        writer.saveAsTable(f"{self.database}.{name}", "parquet", mode)

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def _stored_buckets(self, name: str) -> int | None:
        markers = (
            entry
            for entry in files.list_names(self.spark, self._path(name))
            if entry.startswith(_BUCKETS_MARKER_PREFIX)
        )
        return next(
            (int(marker.removeprefix(_BUCKETS_MARKER_PREFIX)) for marker in markers),
            None,
        )


def _checksums(name: str, df: DataFrame) -> dict[date | None, list[int]]:
    """Return the row count and sum of row hashes per load. The dimension table is treated as a single load."""
    load_date = col("date_added") if name in schemas.FACTS else lit(None).cast("date")
    columns = schemas.TABLES[name].names
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
    return {
        day: stats
        for day, *stats in df.groupBy(load_date)
        .agg(count("*"), F.sum(row_hash))
        .collect()
    }
