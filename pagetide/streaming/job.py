"""Base class and helpers for streaming jobs: the file source, table storage, deduplication and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, collect_set, count, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pagetide.functions.times import interval, time_slot
from pagetide.operators.joins import SIEVE_WORDS, BloomFilter
from pagetide.operators.ordering import top_n_per_group
from pagetide.session import small_tasks
from pagetide.settings import Site
from pagetide.sources import files, scratch
from pagetide.sources.partitioned import PartitionedTable, SubdividedTable
from pagetide.sources.schemas import DATE, HITS, LONG, schema
from pagetide.streaming.state import BATCH_ID_COLUMN, AppendLog, with_batch_id_field

# Limits how much is reprocessed after a failure. Does not affect results.
MAX_BYTES_PER_BATCH = 64 * 1024**3
# Event-time jobs accept hits that arrive up to this long after their event time.
MAX_LATENESS = timedelta(hours=24)
# The columns that `unseen` needs to deduplicate deliveries.
DELIVERY_COLUMNS = ("event_id", "event_ts", "received_ts")


def read_hit_stream(
    spark: SparkSession,
    input_dir: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    columns: StructType = HITS,
) -> DataFrame:
    """Stream hits from the Parquet files arriving in `input_dir`, oldest file first."""
    files.make_folder(spark, input_dir)
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )
    return reader.schema(columns).parquet(input_dir)


def is_too_late() -> Column:
    """Return whether a hit arrived more than `MAX_LATENESS` after its event time."""
    return col("received_ts") > col("event_ts") + interval(MAX_LATENESS)


def with_received_date(hits: DataFrame) -> DataFrame:
    """Add `received_date`, the partition column for quarantined hits."""
    return hits.withColumn("received_date", to_date("received_ts"))


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class StreamJob(ABC):
    """A streaming query over hits that keeps its tables and checkpoint in one folder.

    A job restarted on the same folder resumes from its checkpoint.
    """

    # The schema of the input files.
    INPUT = HITS
    # The columns that `process` needs. Spark can't prune columns across the `foreachBatch` boundary.
    USED: Sequence[str] = ("*",)

    def __init__(self, spark: SparkSession, folder: str, site: Site):
        self.spark = spark
        self.folder = folder
        self.site = site

    @abstractmethod
    def process(self, hits: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Called again with the same batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def start(self, hits: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as `processingTime="5 minutes"`."""

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            with small_tasks(self.spark):
                self.process(rows, batch_id)

        writer = (
            hits.select(*self.USED)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with small_tasks(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def catch_up(self, hits: DataFrame) -> None:
        """Process all available input, then stop."""
        with small_tasks(self.spark):
            query = self.start(hits, availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def table(
        self, name: str, columns: StructType, partition_by: str = "day"
    ) -> PartitionedTable:
        """Return a partitioned table in the job's folder, with a batch id column added to its schema."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/{name}",
            with_batch_id_field(columns),
            partition_by,
        )

    def log(
        self,
        name: str,
        columns: StructType,
        partition_by: str = "day",
        sort_by: Sequence[str] = (),
        stragglers: Callable[[], Column] | None = None,
    ) -> AppendLog:
        """Return an append-only table in the job's folder."""
        path = f"{self.folder}/{name}"
        return AppendLog(
            SubdividedTable(
                self.spark,
                path,
                with_batch_id_field(columns),
                partition_by,
                sort_by,
                stragglers,
                part=BATCH_ID_COLUMN,
            )
        )

    @contextmanager
    def unseen(
        self, hits: DataFrame, batch_id: int, *columns: Column | str
    ) -> Iterator[DataFrame]:
        """Yield `event_id` and `columns` for the batch's hits, deduplicated within the batch and against earlier ones.

        Both duplicates and retries are dropped, keeping the first delivery. Stored ids are read only for the batch's
        event-time hours, so a retry may be arbitrarily late but must keep the original `event_ts`. Use `RetriedHits`
        for retries that change it, or that should fill in missing fields.

        Repeated ids are detected first, so hits that occur only once are not sorted, shuffled or cached.
        """
        seen_log = self.log(
            "seen_hits",
            schema(event_id=LONG, hour=LONG, hour_date=DATE),
            "hour_date",
            ["hour"],
        )
        time_columns = time_slot(col("event_ts"), timedelta(hours=1)).alias(
            "hour"
        ), to_date("event_ts").alias("hour_date")
        deliveries = hits.select(
            "event_id", col("received_ts").alias("_arrival"), *time_columns, *columns
        )
        days, hours, row_count = deliveries.agg(
            collect_set("hour_date"), collect_set("hour"), count("*")
        ).first()
        hour_filter = f"hour IN ({', '.join(map(str, hours))})" if hours else "false"
        with scratch.short_lived(self.spark):
            seen_ids = (
                seen_log.before(batch_id, days).filter(hour_filter).select("event_id")
            )
            # Prefilter the stored ids for a small batch, since those in its hours can far outnumber its own.
            if row_count <= SIEVE_WORDS and seen_log.table.partitions().intersection(
                days
            ):
                seen_ids = BloomFilter.of(hits, "event_id").passing(
                    seen_ids, "event_id"
                )
            duplicate_filter = BloomFilter.of_repeats([hits, seen_ids], "event_id")
            first_deliveries = _deduplicate_deliveries(
                duplicate_filter.passing(deliveries, "event_id")
            )
            deduplicated_hits = first_deliveries.join(
                duplicate_filter.passing(seen_ids, "event_id"), "event_id", "left_anti"
            )
            unique_hits = duplicate_filter.stopped(deliveries, "event_id").drop(
                "_arrival"
            )
            new_hits = unique_hits.unionByName(
                scratch.save(deduplicated_hits.hint("rebalance", "hour_date"))
            )
            yield new_hits
            seen_log.add(new_hits, batch_id)


def _deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the earliest delivery per `event_id`, breaking ties on the remaining columns with nulls last.

    Heavily repeated ids are reduced within each task before the shuffle.
    """
    sort_order = [asc_nulls_last(name) for name in deliveries.columns[1:]]
    return top_n_per_group(deliveries, ["event_id"], sort_order, 1).drop(
        "_arrival", "position"
    )
