"""Read and write spreadsheet-compatible CSV that round-trips every value."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StructType

from pagetide.session import run_concurrently
from pagetide.sources import schemas
from pagetide.sources.stages import (
    Stage,
    list_committed_stages,
    recover_stages,
    new_stage_path,
)

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}


def write_csv(rows: DataFrame, folder: str, mode: str = "error") -> None:
    """Write `rows` with a header in every file. Nulls are written as empty fields and empty strings as `""`."""
    rows.write.options(maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS).csv(
        folder, mode=mode, lineSep="\n"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. A header or value that doesn't match the schema fails the job."""
    # Spark reads an empty field as `nullValue`. A sentinel that never occurs in the data keeps `""` an empty string.
    reader = spark.read.options(
        nullValue=uuid4().hex, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.schema(schema).csv(path)


def read_sheet(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` of a manually maintained sheet as strings. Empty cells become null; empty rows are dropped."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    missing = [name for name in columns if name not in header]
    if missing:
        raise ValueError(
            f"The sheet at {path} has no column {', '.join(missing)}; its header is {header}."
        )
    sheet_df = read_csv(
        spark, path, schemas.schema(**dict.fromkeys(header, schemas.TEXT))
    )
    return sheet_df.select(
        *(nullif(col(name), lit("")).alias(name) for name in columns)
    ).dropna(how="all")


def read_outlet_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the four columns of the media outlet sheet that the reports use."""
    return read_sheet(
        spark, path, ["media", "session_source", "media_type", "media_subtype"]
    )


def announce(step: str) -> None:
    """Log which table or part of an export is about to be written."""
    log.info("Writing %s", step)


def write_bundle(facts: Mapping[str, DataFrame], folder: str) -> None:
    """Export each of the four fact tables to a subfolder of its name, atomically replacing the previous export."""
    stage_bundle(facts, folder).complete()


def stage_bundle(
    facts: Mapping[str, DataFrame],
    folder: str,
    before_write: Callable[[str], None] = announce,
) -> Stage:
    """Stage an export, which has no effect until committed. `before_write` receives the step name `export/<fact>`."""
    spark = facts[schemas.WATERMARK_FACT].sparkSession
    stage_path = new_stage_path(folder)

    def write_fact(name: str) -> None:
        before_write(f"export/{name}")
        write_csv(facts[name], f"{stage_path}/{name}")

    recover_bundle(spark, folder)
    run_concurrently(spark, write_fact, schemas.FACTS)
    return Stage(spark, stage_path, partial(_copy_bundle, spark, folder, stage_path))


def recover_bundle(spark: SparkSession, folder: str) -> None:
    """Finish applying an export that an interrupted job had committed."""
    recover_stages(spark, folder, partial(_copy_bundle, spark, folder))


def read_bundle(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Return the four exported fact tables keyed by name, all from the same export."""
    source_path = next(iter(list_committed_stages(spark, folder)), folder)
    return {
        name: read_csv(spark, f"{source_path}/{name}", schema)
        for name, schema in schemas.FACTS.items()
    }


def _copy_bundle(spark: SparkSession, folder: str, stage: str) -> None:
    def copy_fact(name: str) -> None:
        write_csv(
            read_csv(spark, f"{stage}/{name}", schemas.FACTS[name]),
            f"{folder}/{name}",
            "overwrite",
        )

    run_concurrently(spark, copy_fact, schemas.FACTS)
