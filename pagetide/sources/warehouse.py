"""The target warehouse for loads: one page dimension and four fact tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructField, StructType

from pagetide.session import run_concurrently
from pagetide.sources import csv_files, files, schemas
from pagetide.sources.partitioned import CopyOnWriteTable, PartitionedTable
from pagetide.sources.stages import Stage, commit_stages

PAGES_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class Load:
    """Data to publish atomically: the four `facts` for the given `days`, plus a CSV export if `export_folder` is set.

    `before_write` is called with each fact's name, or `export/<fact>`, just before that output is staged.
    """

    facts: Mapping[str, DataFrame]
    days: Collection[date] = ()
    export_folder: str | None = None
    before_write: Callable[[str], None] = csv_files.announce


class Warehouse(Protocol):
    """Interface for the target of a load. Only one load may write to a warehouse at a time."""

    spark: SparkSession

    def mark(self) -> date | None:
        """Return the watermark: the first day the next load must cover, or None before the first load."""

    def holding_mark(self, watermark: date) -> AbstractContextManager[None]:
        """Hold the watermark during a block of writes, so it advances only if every day is written."""

    def pages(self) -> DataFrame:
        """Return the current page dimension."""

    def greatest_id(self) -> int:
        """Return the highest page id ever stored, or 0 if there has been none."""

    def append_pages(self, df: DataFrame) -> None:
        """Append rows to the page dimension."""

    def fact(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        """Read a fact table, optionally filtered to `days`."""

    def write_fact(self, name: str, df: DataFrame, days: Collection[date]) -> None:
        """Idempotently write a fact table's rows for `days`."""

    def publish(self, load: Load) -> None:
        """Write all facts of a load like `write_fact`, but atomically: readers see either all of them or none."""

    def finish_publishing(self) -> None:
        """Complete a publish that was interrupted after its load became visible."""

    def version(self) -> object:
        """Return a token that changes whenever a publish could make successive fact table reads inconsistent."""


def read_facts(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> dict[str, DataFrame]:
    """Return all four fact tables by name, retrying if a load is published during the read."""
    while True:
        version = warehouse.version()
        facts = run_concurrently(
            warehouse.spark, lambda name: warehouse.fact(name, days), schemas.FACTS
        )
        if warehouse.version() == version:
            return facts


class ParquetWarehouse:
    """A Parquet-backed `Warehouse`. Facts are partitioned by day, the dimension by blocks of ids.

    Writing a fact overwrites the affected partitions, which also removes any partial output of an interrupted load.
    A trial warehouse is a copy-on-write overlay on `base_tables`, keyed by name, and stores only a job's changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base_tables: Mapping[str, DataFrame] | None = None,
    ):
        def build_table(name: str, *table_args: object) -> PartitionedTable:
            if name not in (base_tables or {}):
                return PartitionedTable(spark, f"{folder}/{name}", *table_args)
            base_table = (
                _with_id_block(base_tables[name])
                if name == "dim_pages"
                else base_tables[name]
            )
            return CopyOnWriteTable(
                spark, f"{folder}/{name}", *table_args, original=base_table
            )

        self.spark = spark
        self.tables = {
            name: build_table(name, schema, "event_date", ["page_id"])
            for name, schema in schemas.FACTS.items()
        }
        dimension_schema = StructType(
            [*schemas.DIM_PAGES, StructField("id_block", schemas.LONG)]
        )
        self._dimension = build_table("dim_pages", dimension_schema, "id_block")
        self._journal = f"{folder}/_journal"
        self._issued_ids = f"{folder}/_issued_ids"

    def import_tables(self, tables: Mapping[str, DataFrame]) -> ParquetWarehouse:
        """Populate a new warehouse from existing tables, keyed by name: `dim_pages` and any of the facts."""

        def import_table(name: str) -> None:
            if name == "dim_pages":
                self._dimension.overwrite(_with_id_block(tables[name]))
            else:
                self.tables[name].replace(tables[name])

        run_concurrently(self.spark, import_table, tables)
        return self

    def mark(self) -> date | None:
        _, hold_marker, held_date = max(
            files.list_names(self.spark, self._journal), default=""
        ).partition("_hold_")
        if hold_marker:
            return date.fromisoformat(held_date)
        table = self.tables[schemas.WATERMARK_FACT]
        max_date_added = F.max("date_added")
        latest_partition = max(table.partitions() - {None}, default=None)
        lower_bound = (
            latest_partition
            and table.read([latest_partition]).agg(max_date_added).first()[0]
        )
        # The latest partition almost always holds the maximum, so Parquet statistics let the scan skip the others.
        candidates = (
            table.read().filter(col("date_added") > lower_bound)
            if lower_bound
            else table.read()
        )
        return candidates.agg(max_date_added).first()[0] or lower_bound

    @contextmanager
    def holding_mark(self, watermark: date) -> Iterator[None]:
        """Hold the watermark with an empty marker file until a release marker records that the block completed.

        Spark commits one partition at a time, so a crash could otherwise advance the watermark past missing days.
        """
        version = self.version()
        files.touch(self.spark, f"{self._journal}/{version:08d}_hold_{watermark}")
        yield
        files.touch(self.spark, f"{self._journal}/{version + 1:08d}_release")

    def pages(self) -> DataFrame:
        return self._dimension.read().drop("id_block")

    def greatest_id(self) -> int:
        max_stored_id = self.pages().agg(F.max("page_id")).first()[0] or 0
        return max(
            [max_stored_id, *map(int, files.list_names(self.spark, self._issued_ids))]
        )

    def append_pages(self, df: DataFrame) -> None:
        self._dimension.append(_with_id_block(df))

    def update_pages(self, df: DataFrame) -> None:
        """Upsert rows into the page dimension by `page_id`."""
        self._dimension.upsert(_with_id_block(df), ["page_id"])

    def retire_pages(self, page_ids: DataFrame) -> None:
        """Delete the rows with the given `page_id` values from the dimension. Their ids are never reused."""
        files.touch(self.spark, f"{self._issued_ids}/{self.greatest_id()}")
        id_blocks = self._dimension.partitions_of(_with_id_block(page_ids))
        self._dimension.rewrite(
            self._dimension.read(id_blocks).join(page_ids, "page_id", "left_anti"),
            id_blocks,
        )

    def fact(self, name: str, days: Collection[date] | None = None) -> DataFrame:
        return self.tables[name].read(days)

    def write_fact(self, name: str, df: DataFrame, days: Collection[date]) -> None:
        self.tables[name].replace(df, days)

    def publish(self, load: Load) -> None:
        """Stage the facts, then an export of only the staged rows, and commit them all with a single journal entry.

        That entry also releases any hold on the watermark. The watermark fact is copied into place last, for the sake
        of tools that read the folders as plain Parquet.
        """

        def stage_fact(name: str) -> Stage:
            load.before_write(name)
            return self.tables[name].stage(load.facts[name], load.days)

        stages = run_concurrently(self.spark, stage_fact, load.facts)
        if load.export_folder:
            staged_facts = {
                name: self.tables[name].staged(stage.path)
                for name, stage in stages.items()
            }
            stages["export"] = csv_files.stage_bundle(
                staged_facts, load.export_folder, load.before_write
            )
        commit_stages(
            self.spark,
            stages.values(),
            f"{self._journal}/{self.version():08d}_commit_{uuid4().hex}",
        )
        watermark_stage = stages.pop(schemas.WATERMARK_FACT)
        run_concurrently(self.spark, Stage.complete, stages.values())
        watermark_stage.complete()

    def finish_publishing(self) -> None:
        for table in self.tables.values():
            table.finish_rewrites()

    def version(self) -> int:
        return len(files.list_names(self.spark, self._journal))


def _with_id_block(pages: DataFrame) -> DataFrame:
    return pages.withColumn("id_block", floor(col("page_id") / PAGES_PER_BLOCK))
