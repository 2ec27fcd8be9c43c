"""Fixtures for measuring shuffle size, using hits wide enough for the payload to dominate any overhead."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from pagetide import session
from pagetide.sources import partitioned, scratch
from tests.support import table


@pytest.fixture
def noise():
    """Return a function that generates 2 KB of synthetic, incompressible text."""
    rng = Random(1)
    return lambda: rng.randbytes(1000).hex()


@pytest.fixture
def stored(spark):
    """Return a function that builds an input table backed by a single Parquet file."""
    return lambda rows, name="hits": scratch.save(table(spark, name, rows).coalesce(1))


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that runs an action and reports the total size of the shuffle files it wrote."""
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def measure(action):
        file_sizes = {}
        original_write = DataFrameWriter.parquet

        def scan_shuffle_bytes():
            for path in (
                path
                for local_dir in local_dirs
                for path in Path(local_dir).glob("*/shuffle_*.data")
            ):
                try:
                    file_sizes[path] = path.stat().st_size
                except FileNotFoundError:
                    continue
            return sum(file_sizes.values())

        bytes_before = scan_shuffle_bytes()
        with pytest.MonkeyPatch.context() as patch:
            # Scan after every write, since Spark may delete shuffle files as soon as a job ends.
            patch.setattr(
                DataFrameWriter,
                "parquet",
                lambda *args, **kwargs: (
                    original_write(*args, **kwargs),
                    scan_shuffle_bytes(),
                )[0],
            )
            action()
        return scan_shuffle_bytes() - bytes_before

    return measure


@pytest.fixture
def any_piece_is_large(monkeypatch):
    monkeypatch.setattr(partitioned, "LARGE_PIECE_ROWS", 50, raising=False)
    monkeypatch.setattr(partitioned, "SMALL_PARTITION_ROWS", 50)


@pytest.fixture
def reading_tasks(monkeypatch):
    """Return a function that runs an action with 64 KB tasks and reports the hits' minimum partition count.

    The count is sampled each time the action saves a table that reads those hits.
    """
    monkeypatch.setattr(session, "TASK_BYTES", 64 * 1024, raising=False)

    def measure(hits_df, action):
        partition_counts, original_save = [], scratch.save

        def count_partitions_and_save(df):
            if set(df.inputFiles()) & set(hits_df.inputFiles()):
                partition_counts.append(hits_df.select("*").rdd.getNumPartitions())
            return original_save(df)

        monkeypatch.setattr(scratch, "save", count_partitions_and_save)
        action()
        return min(partition_counts)

    return measure
