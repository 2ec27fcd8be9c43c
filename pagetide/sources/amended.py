"""Merge-on-read tables for frequent, sparse updates across many large partitions.

Rewriting a partition costs the same whether one row changes or all of them do. Updated rows are therefore appended to
a change log (*amendments*) and merged with the base (*settled*) table at read time. A partition is only rewritten once
its amendments reach a threshold relative to its row count, or on request.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_if, desc, lit, row_number
from pyspark.sql.types import BooleanType, StructType

from pagetide.operators.joins import BloomFilter, null_safe_join, union_by_name
from pagetide.sources import scratch
from pagetide.sources.partitioned import Partition, PartitionedTable
from pagetide.sources.schemas import LONG, schema

# Rewrite a partition once it has one amendment per this many base rows, which caps write amplification at this factor.
ROWS_PER_AMENDMENT = 8
# Broadcast the keys of up to this many amendments to avoid shuffling the base table on read.
BROADCAST_AMENDMENTS = 1_000_000

_AMENDMENT_METADATA_SCHEMA = schema(revision=LONG, moved_away=BooleanType())


class AmendedTable:
    """A base table (`settled`) merged on read with separately stored amendments. `key` must be unique and non-null."""

    def __init__(self, settled: PartitionedTable, log_path: str, key: str):
        self._settled = settled
        self._key = key
        self._column = settled.column
        self._amendments = replace(
            settled,
            path=log_path,
            schema=StructType([*settled.schema, *_AMENDMENT_METADATA_SCHEMA]),
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the current rows of all or the given partitions. Partitions without amendments skip the merge."""
        return self._current(partitions, lambda df: df)

    def look_up(
        self, keys_df: DataFrame, partitions: Collection[Partition]
    ) -> DataFrame:
        """Return the current rows in `partitions` whose key is in `keys_df`, prefiltering to reduce the shuffle."""
        # Join on the keys alone first, since the full set of requested keys may be too large for a Bloom filter.
        keys = union_by_name(
            table.read(partitions).select(self._key)
            for table in (self._settled, self._amendments)
        )
        matched_keys_df = scratch.save(
            keys.join(scratch.save(keys_df.select(self._key)), self._key, "left_semi")
        )
        bloom_filter = BloomFilter.of(matched_keys_df, self._key)
        candidates_df = self._current(
            partitions, lambda df: bloom_filter.passing(df, self._key)
        )
        return candidates_df.join(matched_keys_df, self._key, "left_semi")

    def insert(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Append rows with new keys and compact the resulting small files in `partitions`."""
        self._settled.append(df)
        self._settled.compact(partitions)

    def amend(self, current_df: DataFrame, updates_df: DataFrame) -> None:
        """Record `updates_df` as replacing the rows of `current_df` with the same keys. Both are read multiple times.

        A row that changes partition is moved atomically, leaving only a key-only tombstone in the old partition.
        """
        join_keys = [self._column, self._key]
        old_keys_df = current_df.select(*join_keys).join(
            updates_df, self._key, "left_semi"
        )
        tombstones_df = null_safe_join(
            old_keys_df, updates_df.select(*join_keys), join_keys, "left_anti"
        )
        dfs = updates_df.withColumn("moved_away", lit(False)), tombstones_df.withColumn(
            "moved_away", lit(True)
        )
        amendments_df, move_count = scratch.save_and_measure(
            union_by_name(dfs), count_if("moved_away")
        )
        affected_partitions = self._amendments.partitions_of(amendments_df)
        if not affected_partitions:
            return

        self._amendments.finish_rewrites()
        existing_df = self._amendments.read(affected_partitions)
        revision = (existing_df.agg(F.max("revision")).first()[0] or 0) + 1
        amendments_df = amendments_df.withColumn("revision", lit(revision).cast(LONG))
        if move_count:
            self._amendments.rewrite(existing_df.unionByName(amendments_df))
        else:
            self._amendments.append(amendments_df)
        self._fold(self._due(affected_partitions))
        self._amendments.compact(affected_partitions)

    def pending(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Return the number of pending amendments for each partition that has any."""
        amended = self._amendments.partitions()
        return self._counts(
            self._amendments,
            amended if partitions is None else amended.intersection(partitions),
        )

    def settle(self, partitions: Collection[Partition] | None = None) -> None:
        """Merge amendments into the base table for all or the given partitions. The result of `read` is unchanged."""
        self._settled.finish_rewrites()
        self._amendments.finish_rewrites()
        self._fold(set(self.pending(partitions)))

    def revise(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite whole partitions with the result of `transform`, retaining no earlier versions of their rows."""
        self.settle(partitions)
        if partitions:
            self._settled.rewrite(transform(self._settled.read(partitions)), partitions)

    def _current(
        self,
        partitions: Collection[Partition] | None,
        prune: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        pending = self.pending(partitions)
        amended_partitions = set(pending)
        base_df = prune(self._settled.read(partitions))
        if not amended_partitions:
            return base_df
        join_keys = [self._column, self._key]
        in_amended = self._settled.within(amended_partitions)
        amendments_df = prune(self._amendments.read(amended_partitions))
        amended_keys_df = amendments_df.select(*join_keys)
        if sum(pending.values()) <= BROADCAST_AMENDMENTS:
            amended_keys_df = broadcast(amended_keys_df)
        unchanged_df = null_safe_join(
            base_df.filter(in_amended), amended_keys_df, join_keys, "left_anti"
        )
        recency_rank = row_number().over(
            Window.partitionBy(*join_keys).orderBy(desc("revision"))
        )
        latest_df = amendments_df.withColumn("recency", recency_rank).filter(
            "recency = 1 AND NOT moved_away"
        )
        return union_by_name(
            [
                base_df.filter(~in_amended),
                unchanged_df,
                latest_df.select(*self._settled.schema.names),
            ]
        )

    def _counts(
        self, table: PartitionedTable, partitions: Collection[Partition]
    ) -> dict[Partition, int]:
        return (
            dict(table.read(partitions).groupBy(self._column).count().collect())
            if partitions
            else {}
        )

    def _due(self, partitions: Collection[Partition]) -> set[Partition]:
        base_counts = self._counts(self._settled, partitions)
        pending = self.pending(partitions)
        return {
            part
            for part in pending
            if pending[part] * ROWS_PER_AMENDMENT >= base_counts.get(part, 0)
        }

    def _fold(self, partitions: set[Partition]) -> None:
        """Merge the amendments of `partitions` into the base table, then clear them.

        A crash between the two writes is safe, because reapplying the leftover amendments is idempotent.
        """
        if partitions:
            self._settled.rewrite(self.read(partitions), partitions)
            self._amendments.clear(partitions)
