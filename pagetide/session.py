"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
# Target compressed bytes per task within `small_tasks`. Does not affect results.
TASK_BYTES = 32 * 1024 * 1024
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

DEFAULT_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most aggregations here have nearly as many groups as rows, so a small first-level hash map only adds a probe.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # A load generates more classes than the default codegen cache holds, and evicted classes must warm up again.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Listing two months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("pagetide").config(
        map={**DEFAULT_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master == "local" or master.startswith("local[")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the target partition sizes at `TASK_BYTES`, keeping any smaller configured values.

    Spark sizes tasks by compressed bytes, and hits are over ten times larger in memory than in Parquet. At the default
    partition sizes, a task that sorts or groups hits needs more than a gigabyte of memory or spills to disk.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    current_sizes = {key: spark.conf.get(key, None) for key in _PARTITION_SIZE_KEYS}
    saved_sizes = {
        key: size
        for key, size in current_sizes.items()
        if size is None or parse_bytes(size) > TASK_BYTES
    }
    for key in saved_sizes:
        spark.conf.set(key, TASK_BYTES)
    try:
        yield
    finally:
        for key, size in saved_sizes.items():
            if size is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, size)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run `action` on the items concurrently, so that one job's straggler tasks don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
