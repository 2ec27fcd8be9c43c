"""Read input tables from a dataset folder."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.events import has_event_date
from pagetide.settings import Site, configured_sites
from pagetide.sources import files, schemas, scratch
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.stages import list_committed_stages
from pagetide.sources.warehouse import ParquetWarehouse


@dataclass(frozen=True)
class Inputs:
    """Source data and site configuration for the traffic reports."""

    hits: DataFrame
    snapshots: DataFrame
    outlets: DataFrame
    site: Site


class Dataset:
    """Reads Parquet tables by name, each with its declared schema.

    A table is the file or folder `<name>.parquet`, or the folder `<name>`, as in a warehouse or a hit store.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a table declared in `schemas.TABLES`."""
        schema = schemas.TABLES[name]
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(f"{path}.parquet")
        if "event_date" in schema.names and list_committed_stages(self.spark, path):
            return PartitionedTable(self.spark, path, schema).read()
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def create_views(self) -> None:
        """Register a temporary view for each known table in the folder."""
        table_names = {
            name.removesuffix(".parquet")
            for name in files.list_names(self.spark, self.folder)
        }
        for name in table_names & schemas.TABLES.keys():
            self.table(name).createOrReplaceTempView(name)

    @cached_property
    def site(self) -> Site:
        """The primary site configured for the session."""
        return configured_sites(self.spark)[0]

    @cached_property
    def hits(self) -> DataFrame:
        """The tracked events, including duplicates."""
        return self.table("hits")

    @property
    def dated_hits(self) -> DataFrame:
        """The tracked events that have an event date."""
        return self.hits.filter(has_event_date())

    @property
    def deliveries(self) -> DataFrame:
        """The union of tracked events and their retries. Only retries have a `delivery_id`."""
        return self.table("hit_retries").unionByName(
            self.hits, allowMissingColumns=True
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        """The stored page snapshot for each URL."""
        return self.table("page_snapshots")

    @cached_property
    def outlets(self) -> DataFrame:
        """The manually maintained lookup table of media outlets."""
        return self.table("referral_sites")

    @cached_property
    def pages(self) -> DataFrame:
        """The page dimension from previous loads."""
        return self.table("dim_pages")

    @cached_property
    def facts(self) -> dict[str, DataFrame]:
        """The four fact tables from previous loads, keyed by name."""
        return {name: self.table(name) for name in schemas.FACTS}

    @property
    def inputs(self) -> Inputs:
        """The load inputs for the primary site."""
        return Inputs(self.hits, self.snapshots, self.outlets, self.site)

    @property
    def archive(self) -> Inputs:
        """Like `inputs`, but with the archived hits retained for backfills."""
        return Inputs(
            self.table("archived_hits"), self.snapshots, self.outlets, self.site
        )

    def warehouse_copy(
        self, *table_names: str, folder: str | None = None
    ) -> ParquetWarehouse:
        """Return a sandbox warehouse seeded with the named tables, in a new scratch folder by default."""
        base_tables = {name: self.table(name) for name in table_names}
        return ParquetWarehouse(
            self.spark, folder or scratch.new_path(self.spark, "warehouse"), base_tables
        )
