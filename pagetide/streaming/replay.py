"""Replays stored hits through a streaming job in arrival order, to test the job or backfill its state."""

from __future__ import annotations

import time
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, spark_partition_id

from pagetide.session import run_concurrently, small_tasks
from pagetide.sources import files
from pagetide.streaming.job import MAX_BYTES_PER_BATCH, StreamJob, read_hit_stream


def replay(
    job: StreamJob,
    hits: DataFrame,
    deliveries: int = 3,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Deliver `hits` to the job's input directory in `received_ts` order and return the job's result.

    The job stops after each delivery and restarts from its checkpoint for the next. Spark orders files by modification
    time, so each file gets a distinct one, which preserves the order however a delivery is split into batches.
    """
    spark = job.spark
    input_dir = f"{job.folder}/inbox"
    staging_dir = f"{job.folder}/outbox-{uuid4().hex}"
    range_filters = _build_time_range_filters(hits, deliveries)
    files_per_delivery = max(1, len(hits.inputFiles()) // deliveries)

    def stage_delivery(index: int) -> list[str]:
        return _write_delivery(
            hits.filter(range_filters[index]),
            f"{staging_dir}/{index}",
            files_per_delivery,
            max_bytes_per_batch,
        )

    with small_tasks(spark):
        staged_deliveries = run_concurrently(
            spark, stage_delivery, range(len(range_filters))
        ).values()
    stream = read_hit_stream(spark, input_dir, max_bytes_per_batch, job.INPUT)
    mtime = int(time.time()) - sum(map(len, staged_deliveries))
    for paths in staged_deliveries:
        for path in paths:
            files.publish(spark, path, f"{input_dir}/{path.rpartition('/')[2]}", mtime)
            mtime += 1
        job.catch_up(stream)
    return job.result()


def _build_time_range_filters(hits: DataFrame, num_ranges: int) -> list[Column]:
    """Return filters that split hits into consecutive `received_ts` ranges of similar row count. Nulls go in the first."""
    received_ts = col("received_ts")
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    # Collect the boundaries as strings to avoid time zone conversion.
    boundaries = (
        quantiles
        and hits.agg(
            percentile_approx(received_ts, quantiles).cast("array<string>")
        ).first()[0]
    )
    cumulative_filters = [
        received_ts.isNull() | (received_ts <= lit(boundary).cast("timestamp_ntz"))
        for boundary in boundaries or []
    ]
    return [
        ~previous & current
        for previous, current in pairwise([lit(False), *cumulative_filters, lit(True)])
    ]


def _write_delivery(
    hits: DataFrame, folder: str, num_files: int, max_bytes_per_batch: int
) -> list[str]:
    """Write hits as Parquet and return the paths in order, range-partitioning into `num_files` if they exceed a batch."""
    spark, output_dir = hits.sparkSession, f"{folder}/unsorted"
    hits.write.parquet(output_dir)
    if files.get_folder_size(spark, output_dir) > max_bytes_per_batch:
        output_dir = f"{folder}/sorted"
        partitioned_hits = hits.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(num_files, "received_ts", "origin")
        partitioned_hits.drop("origin").write.parquet(output_dir)
    file_names = (
        name
        for name in files.list_names(spark, output_dir)
        if name.endswith(".parquet")
    )
    return [
        f"{output_dir}/{name}"
        for name in sorted(file_names, key=lambda name: (len(name), name))
    ]
