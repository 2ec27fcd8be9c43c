"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pagetide.session import is_local
from pagetide.sources import files

CHECKPOINT_KEY = "spark.checkpoint.dir"

_process_folder_name = ContextVar("own_folder_name", default=f"pagetide-{uuid4().hex}")
_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may leave that setting out. It gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_KEY, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _temporary_folder(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _temporary_folder(master: str) -> str:
    if not is_local(master):
        raise RuntimeError(
            f"Set {CHECKPOINT_KEY} to a folder that every executor of the cluster can reach."
        )
    folder = tempfile.mkdtemp(prefix="pagetide-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this process's scratch folder."""
    return f"{_process_folder(spark)}/{label}-{uuid4().hex}"


def _process_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{_process_folder_name.get()}"


def cleanup(spark: SparkSession) -> None:
    """Delete this process's scratch folder, invalidating any DataFrames backed by its tables."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, _process_folder(spark))
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread saved in the block, so that long-running streams don't accumulate them."""
    token = _process_folder_name.set(
        f"{_process_folder_name.get()}/block-{uuid4().hex}"
    )
    try:
        yield
    finally:
        cleanup(spark)
        _process_folder_name.reset(token)


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a scratch table and return it, truncating lineage and giving Spark size statistics."""
    return _write_and_read_back(rows, new_path(rows.sparkSession, "table"))


def save_result_and_cleanup(
    spark: SparkSession, work: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `work`, then delete any intermediate tables it saved."""
    path = new_path(spark, "table")
    with short_lived(spark):
        return _write_and_read_back(work(), path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_and_observe(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Like `save`, but also compute named numeric aggregates during the write. They default to 0 for empty input."""
    observation = Observation()
    saved_df = save(rows.observe(observation, *metrics))
    return saved_df, {name: value or 0 for name, value in observation.get.items()}


def save_and_measure(rows: DataFrame, measure: Column) -> tuple[DataFrame, float]:
    """Like `save_and_observe`, but for a single aggregate."""
    saved_df, metrics = save_and_observe(rows, measure.alias("measure"))
    return saved_df, metrics["measure"]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like `save`, but preserve partitioning and row order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
