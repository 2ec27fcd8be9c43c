"""Parquet tables with partition-level updates."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DateType, StructType

from pagetide.session import run_concurrently
from pagetide.sources import files
from pagetide.sources.stages import (
    Stage,
    list_committed_stages,
    recover_stages,
    new_stage_path,
)

Partition = date | int | None

# Partitions with at most this many rows are not worth splitting across tasks.
SMALL_PARTITION_ROWS = 100_000
# Rows are written without a shuffle if each (task, table partition) pair averages at least this many rows.
LARGE_PIECE_ROWS = 20_000
# A partition is fragmented if it has more files or folders than this count and their average size is below this size.
MAX_SMALL_PIECES = 32
SMALL_PIECE_BYTES = 2 * 1024 * 1024

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
        for column in schema
    )
    return spark.range(0).selectExpr(*columns).filter("false")


def collect_distinct_days(
    rows: DataFrame, column: str = "event_date"
) -> set[date | None]:
    """Collect the distinct dates in `rows`. Date cardinality stays low regardless of the row count."""
    return {row[0] for row in rows.select(column).distinct().collect()}


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by one column, usually the date, with each file sorted by `sort_by`.

    Updates overwrite whole partitions, so a failed or retried update never creates duplicates, and other partitions
    are neither read nor written. Only one job may write to a table at a time.

    For tables with wide rows that mostly arrive clustered by partition, `stragglers` is a predicate for the outliers.
    If a row count confirms that the remaining rows are clustered, only the outliers are shuffled before writing.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str = "event_date"
    sort_by: Sequence[str] = ()
    stragglers: Callable[[], Column] | None = None

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        # List stages before data files: a stage that has already been removed was fully applied.
        stage_paths = list_committed_stages(self.spark, self.path)
        df = self._read_files(partitions)
        for path in stage_paths:
            staged_df = (
                self.staged(path)
                if partitions is None
                else self.staged(path).filter(self.within(partitions))
            )
            df = df.filter(~self.within(self._replaced_by(path))).unionByName(staged_df)
        return df

    def partitions(self) -> set[Partition]:
        """Return all partitions that have been written, including those that are now empty."""
        return self._in_place().union(
            *map(self._replaced_by, list_committed_stages(self.spark, self.path))
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `rows`."""
        return collect_distinct_days(rows, self.column)

    def within(self, partitions: Collection[Partition]) -> Column:
        """Build a predicate matching rows in the given partitions. It never evaluates to null."""
        column = col(self.column)
        sql_type = self.schema[self.column].dataType.simpleString()
        values = ", ".join(
            f"{sql_type}('{partition}')"
            for partition in partitions
            if partition is not None
        )
        predicate = column.isNotNull() & expr(
            f"`{self.column}` IN ({values})" if values else "false"
        )
        return predicate | column.isNull() if None in partitions else predicate

    def append(self, rows: DataFrame) -> None:
        """Append `rows` to the table."""
        self.finish_rewrites()
        self._write(self._arranged(rows), "append")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`. Not atomic: after a crash, retry with the same rows."""
        self.finish_rewrites()
        self._write(self._arranged(rows), "overwrite")

    def replace(self, rows: DataFrame, partitions: Collection[Partition] = ()) -> None:
        """Like `overwrite`, but also truncate any of `partitions` absent from `rows`. Evaluates `rows` twice."""
        self.finish_rewrites()
        self._count_and_swap_in(rows, partitions)

    def rewrite(self, rows: DataFrame, partitions: Collection[Partition] = ()) -> None:
        """Like `replace`, but atomic. Use when `rows` derives from the data it replaces and can't be recomputed."""
        self.stage(rows, partitions).complete()

    def clear(self, partitions: Collection[Partition]) -> None:
        """Atomically truncate the given partitions."""
        self.rewrite(empty_dataframe(self.spark, self.schema), partitions)

    def stage(self, rows: DataFrame, partitions: Collection[Partition] = ()) -> Stage:
        """Stage a `rewrite`, which has no effect until committed."""
        self.finish_rewrites()
        path = new_stage_path(self.path)
        observation = Observation()
        # Wrap the value in a struct so that `collect_set` keeps the null partition.
        metrics = collect_set(struct(self.column)).alias("filled"), count("*").alias(
            "rows"
        )
        rows.select(*self.schema.names).observe(observation, *metrics).write.parquet(
            f"{path}/rows"
        )
        written = {partition for (partition,) in observation.get["filled"]}
        files.write_line(
            self.spark,
            f"{path}/partitions",
            " ".join(map(self._name, {*written, *partitions})),
        )
        all_small = observation.get["rows"] <= SMALL_PARTITION_ROWS
        return Stage(
            self.spark,
            path,
            partial(
                self._swap_in, self.staged(path), all_small, {*partitions} - written
            ),
        )

    def staged(self, stage_path: str) -> DataFrame:
        """Read the rows staged at `stage_path`."""
        return self.spark.read.schema(self.schema).parquet(f"{stage_path}/rows")

    def finish_rewrites(self) -> None:
        """Finish applying any rewrite that an interrupted job had committed. Runs before every write."""

        def apply_stage(stage_path: str) -> None:
            self._count_and_swap_in(
                self.staged(stage_path), self._replaced_by(stage_path)
            )

        recover_stages(self.spark, self.path, apply_stage)

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes`, matching on `keys` with null-safe equality. Evaluates `changes` multiple times."""
        affected_partitions = self.partitions_of(changes)
        if not affected_partitions:
            return
        target_df = self.read(affected_partitions).alias("stored")
        source_df = changes.alias("changed")
        join_cond = [
            col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in keys
        ]
        self.rewrite(
            target_df.join(source_df, join_cond, "left_anti").unionByName(
                changes.select(*self.schema.names)
            )
        )

    def compact(
        self, partitions: Collection[Partition], **column_updates: Column
    ) -> None:
        """Compact any of `partitions` that are fragmented, applying `column_updates` to the rewritten rows.

        Running this after each write keeps the file count proportional to data size rather than to the number of
        writes. It copies less than `SMALL_PIECE_BYTES` per merged file or folder, so large writes are never copied.
        """
        if fragmented := set(filter(self._is_fragmented, partitions)):
            self.rewrite(self.read(fragmented).withColumns(column_updates), fragmented)

    def _is_fragmented(self, partition: Partition) -> bool:
        folder = self._folder(partition)
        num_entries = sum(
            not name.startswith(("_", "."))
            for name in files.list_names(self.spark, folder)
        )
        return (
            num_entries > MAX_SMALL_PIECES
            and files.get_folder_size(self.spark, folder)
            < num_entries * SMALL_PIECE_BYTES
        )

    def _read_files(self, partitions: Collection[Partition] | None) -> DataFrame:
        existing = self._in_place()
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        folders = [self.path] if selected == existing else map(self._folder, selected)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.schema.names)

    def _count_and_swap_in(
        self, rows: DataFrame, partitions: Collection[Partition]
    ) -> None:
        counts = dict(rows.groupBy(self.column).count().collect())
        self._swap_in(
            rows,
            max(counts.values(), default=0) <= SMALL_PARTITION_ROWS,
            {*partitions} - counts.keys(),
        )

    def _swap_in(
        self, rows: DataFrame, all_small: bool, partitions_to_truncate: set[Partition]
    ) -> None:
        self._empty(partitions_to_truncate)
        # Rebalancing is size-based, so it would leave a single task writing all small partitions sequentially.
        num_tasks = self.spark.sparkContext.defaultParallelism
        self._write(
            (
                rows.repartition(num_tasks, self.column)
                if all_small
                else self._arranged(rows)
            ),
            "overwrite",
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Distribute `rows` to avoid small output files. With `stragglers`, `rows` is evaluated up to three times."""
        if self.stragglers is None:
            return self._rebalanced(rows)
        is_outlier = self.stragglers().eqNullSafe(True)
        counts_df = (
            rows.filter(~is_outlier).groupBy(spark_partition_id(), self.column).count()
        )
        if (counts_df.agg(avg("count")).first()[0] or 0) < LARGE_PIECE_ROWS:
            return self._rebalanced(rows)
        return rows.filter(~is_outlier).unionByName(
            self._rebalanced(rows.filter(is_outlier))
        )

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance `rows` so that a small partition becomes one file and a large one is split across tasks."""
        return rows.hint("rebalance", self.column)

    def _write(self, rows: DataFrame, mode: str) -> None:
        sorted_df = rows.select(*self.schema.names).sortWithinPartitions(
            self.column, *self.sort_by
        )
        sorted_df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            self.column
        ).parquet(self.path, mode)

    def _empty(self, partitions: set[Partition]) -> None:
        def truncate_partition(partition: Partition) -> None:
            empty_dataframe(self.spark, self.schema).drop(self.column).write.parquet(
                self._folder(partition), "overwrite"
            )

        run_concurrently(
            self.spark, truncate_partition, partitions and partitions & self._in_place()
        )

    def _name(self, partition: Partition) -> str:
        return f"{self.column}={_NULL_PARTITION if partition is None else partition}"

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self._name(partition)}"

    def _in_place(self) -> set[Partition]:
        return self._named(files.list_names(self.spark, self.path))

    def _replaced_by(self, stage_path: str) -> set[Partition]:
        return self._named(
            files.read_line(self.spark, f"{stage_path}/partitions").split()
        )

    def _named(self, names: Iterable[str]) -> set[Partition]:
        parse = (
            date.fromisoformat
            if isinstance(self.schema[self.column].dataType, DateType)
            else int
        )
        parts = (name.partition("=") for name in names)
        return {
            None if value == _NULL_PARTITION else parse(value)
            for key, _, value in parts
            if key == self.column
        }


@dataclass(frozen=True)
class SubdividedTable(PartitionedTable):
    """A table subpartitioned by the column `part`. Each subpartition can be overwritten independently."""

    part: str = field(kw_only=True)

    def overwrite_parts(self, rows: DataFrame) -> set[Partition]:
        """Overwrite the subpartitions present in `rows` and return their parent partitions."""
        self.finish_rewrites()
        observation = Observation()
        partitions_metric = collect_set(struct(self.column)).alias("filled")
        observed_df = self._arranged(rows.select(*self.schema.names)).observe(
            observation, partitions_metric
        )
        sorted_df = observed_df.sortWithinPartitions(
            self.column, self.part, *self.sort_by
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.column, self.part).parquet(self.path, "overwrite")
        return {partition for (partition,) in observation.get["filled"]}

    def _write(self, rows: DataFrame, mode: str) -> None:
        """Write each partition separately, since a dynamic overwrite would keep subpartitions absent from `rows`."""

        def write_partition(partition: Partition) -> None:
            df = (
                rows.filter(self.within([partition]))
                .select(*self.schema.names)
                .drop(self.column)
            )
            writer = df.sortWithinPartitions(self.part, *self.sort_by).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(self.part).parquet(self._folder(partition), mode)

        run_concurrently(self.spark, write_partition, self.partitions_of(rows))


@dataclass(frozen=True)
class CopyOnWriteTable(PartitionedTable):
    """A table that uses `original` as its base data and stores only modified partitions."""

    original: DataFrame = field(kw_only=True)

    def append(self, rows: DataFrame) -> None:
        to_copy = self.partitions_of(rows) - self.partitions()
        super().append(
            self.original.filter(self.within(to_copy)).unionByName(
                rows.select(*self.schema.names)
            )
        )

    def _read_files(self, partitions: Collection[Partition] | None) -> DataFrame:
        modified = self._in_place()
        is_unmodified = (
            ~self.within(modified)
            if partitions is None
            else self.within(set(partitions) - modified)
        )
        return (
            super()
            ._read_files(partitions)
            .unionByName(self.original.filter(is_unmodified))
        )

    def _empty(self, partitions: set[Partition]) -> None:
        super()._empty(partitions)
        for partition in partitions:
            files.make_folder(self.spark, self._folder(partition))
