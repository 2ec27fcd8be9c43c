"""Import exported reports and load them into the `traffic_all` fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, date_add

from pagetide.operators import exports, star_schema
from pagetide.operators.exports import REPORT_SCOPES
from pagetide.operators.ordering import with_position
from pagetide.session import run_concurrently
from pagetide.settings import Site
from pagetide.sources import schemas, scratch
from pagetide.sources.dataset import Dataset
from pagetide.sources.partitioned import PartitionedTable, collect_distinct_days
from pagetide.sources.warehouse import Warehouse


class ExportStore:
    """File-based store for the latest rows of the session, conversion and engagement reports."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder

    def _table(self, report: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self._folder}/{report}", schemas.TABLES[f"{report}_export"]
        )

    def current(self, report: str) -> DataFrame:
        """Read the latest rows of a report in `REPORT_SCOPES`."""
        return self._table(report).read()

    def merge_pulls(self, report: str, updates_df: DataFrame) -> None:
        """Upsert rows, rewriting only the affected date partitions. The result is independent of merge order."""
        table = self._table(report)
        partitions = table.partitions_of(updates_df)
        if partitions:
            table.rewrite(
                exports.get_latest_rows(
                    table.read(partitions).unionByName(updates_df),
                    REPORT_SCOPES[report],
                )
            )

    def engagement(self) -> DataFrame:
        """Read the accepted rows of the engagement report."""
        return self.spark.read.schema(schemas.ENGAGEMENT_REPORT).parquet(
            f"{self._folder}/engagement"
        )

    def rejected_lines(self) -> DataFrame:
        """Read the malformed lines of the engagement report in their raw form."""
        return self.spark.read.schema(schemas.ENGAGEMENT_LINES).parquet(
            f"{self._folder}/rejected_lines"
        )

    def import_engagement_lines(self, lines_df: DataFrame) -> DataFrame:
        """Overwrite the previous import with all lines delivered so far. Return the parsed lines with their status."""
        parsed_df = scratch.save(exports.parse_engagement_lines(lines_df))
        accepted_df = parsed_df.filter(col("status") == "accepted").select(
            *schemas.ENGAGEMENT_REPORT.names
        )
        rejected_df = parsed_df.filter(col("status") == "rejected").select(
            *schemas.ENGAGEMENT_LINES.names
        )
        accepted_df.write.parquet(f"{self._folder}/engagement", "overwrite")
        rejected_df.write.parquet(f"{self._folder}/rejected_lines", "overwrite")
        return parsed_df

    def import_all(self, data: Dataset) -> None:
        """Import all three reports from the dataset."""
        run_concurrently(
            self.spark,
            lambda report: self.merge_pulls(report, data.table(f"{report}_export")),
            REPORT_SCOPES,
        )
        self.import_engagement_lines(data.table("engagement_lines"))


def write_sorted_report(df: DataFrame, folder: str) -> DataFrame:
    """Sort rows by title and delivery order, add `position`, write them to a new directory and read them back.

    Each file holds a contiguous range, so reading the files in name order gives the sorted report.
    """
    sorted_df = with_position(df, asc_nulls_last("page_title"), "row_id")
    sorted_df.write.parquet(folder)
    return df.sparkSession.read.schema(sorted_df.schema).parquet(folder)


def load_exported_reports(store: ExportStore, warehouse: Warehouse, site: Site) -> None:
    """Load the store's reports into `traffic_all`, keeping only pages in the page dimension.

    The load date is the event date plus one day, so a backfill never advances the high-water mark past later dates
    that have yet to be loaded.
    """
    traffic_df = exports.exported_traffic(
        store.current("session"), store.current("conversion"), store.engagement(), site
    )
    page_ids_df = star_schema.page_ids(warehouse.pages())
    fact_df = scratch.save(
        star_schema.fact_rows(
            "traffic_all", traffic_df, page_ids_df, date_add("event_date", 1)
        )
    )
    warehouse.write_fact("traffic_all", fact_df, collect_distinct_days(fact_df))
