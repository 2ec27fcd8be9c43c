"""The two table types that hold streaming results and state. Both are idempotent under batch replay.

State is kept in tables with no watermark, so late and out-of-order hits are still counted. Each micro-batch is
processed with ordinary batch queries, so hot keys are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when, zeroifnull
from pyspark.sql.types import StructField, StructType

from pagetide.operators.joins import union_by_name
from pagetide.sources.partitioned import PartitionedTable, SubdividedTable
from pagetide.sources.schemas import LONG

BATCH_ID_COLUMN = "batch_id"


def with_batch_id_field(schema: StructType) -> StructType:
    """Return `schema` with an extra field recording which batch wrote each row."""
    return StructType([*schema, StructField(BATCH_ID_COLUMN, LONG)])


@dataclass(frozen=True)
class AppendLog:
    """An append-only table. Each day is subpartitioned by batch id and compacted once it has many subpartitions."""

    table: SubdividedTable

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, overwriting any left by a previous attempt at the same batch."""
        days = self.table.overwrite_parts(df.withColumn(BATCH_ID_COLUMN, lit(batch_id)))
        # Only the latest batch can be replayed, so all earlier ones can share one batch id and subpartition.
        self.table.compact(
            days, **{BATCH_ID_COLUMN: greatest(BATCH_ID_COLUMN, lit(batch_id - 1))}
        )

    def before(self, batch_id: int, days: Collection[date] | None = None) -> DataFrame:
        """Return the rows written by batches before `batch_id`, optionally filtered to `days`."""
        return (
            self.table.read(days)
            .filter(col(BATCH_ID_COLUMN) < batch_id)
            .drop(BATCH_ID_COLUMN)
        )

    def read(self) -> DataFrame:
        """Return all rows written so far."""
        return self.table.read().drop(BATCH_ID_COLUMN)


@dataclass(frozen=True)
class RunningTotals:
    """A table with one row per `keys`: running sums of `measures`, columns `derived` from them, and a batch id."""

    table: PartitionedTable
    keys: Sequence[str]
    measures: Sequence[str]
    derived: Sequence[Column] = ()

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add `increments` to the rows this batch has not yet updated, rewriting only the affected partitions."""
        affected_partitions = self.table.partitions_of(increments)
        if not affected_partitions:
            return

        def sum_measure(measure: str) -> Column:
            stored_total = F.sum(when(col(BATCH_ID_COLUMN).isNotNull(), col(measure)))
            return zeroifnull(
                when(F.max(BATCH_ID_COLUMN) == batch_id, stored_total).otherwise(
                    F.sum(measure)
                )
            ).alias(measure)

        combined = union_by_name([self.table.read(affected_partitions), increments])
        totals = combined.groupBy(self.table.column, *self.keys).agg(
            *map(sum_measure, self.measures)
        )
        self.table.rewrite(
            totals.select(
                "*", *self.derived, lit(batch_id).cast(LONG).alias(BATCH_ID_COLUMN)
            )
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read().drop(self.table.column, BATCH_ID_COLUMN)
