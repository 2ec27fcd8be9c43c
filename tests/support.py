"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from pagetide.sources import schemas

MONDAY_NOON = datetime(2024, 2, 5, 12)

_event_ids = count(1)


def sample_folder(name: str) -> str:
    """Return the path of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def hit(
    after: timedelta = timedelta(),
    delay: timedelta = timedelta(seconds=1),
    **fields: object,
) -> dict:
    """Build a direct page view at `MONDAY_NOON + after`, received `delay` later. `fields` override the defaults."""
    event_ts = MONDAY_NOON + after
    return {
        "event_id": next(_event_ids),
        "event_date": event_ts.date(),
        "event_ts": event_ts,
        "received_ts": event_ts + delay,
        "user_id": 1,
        "session_id": "s1",
        "event_name": "page_view",
        "engagement_seconds": 10,
        "page_title": "Home - Example",
        "full_page_url": "example.org/",
        "page_referrer": "",
        "session_source": "(direct)",
        "session_medium": "(none)",
        "session_channel": "Direct",
        "conv_source": "(direct)",
        "conv_medium": "(none)",
        "conv_channel": "Direct",
        "country": "Northland",
        "region": "Coast",
        "city": "Port",
        "device": "desktop",
        **fields,
    }


def views(number: int, **fields: object) -> list[dict]:
    """Build `number` hits that differ only in event ID."""
    return [hit(**fields) for _ in range(number)]


def snapshot(
    url: str, html: str | None = None, redirect_url: str | None = None, **fields: object
) -> dict:
    """Build a snapshot record for a fetched page."""
    return {
        "page_url": url,
        "html": html,
        "redirect_url": redirect_url,
        "fetched_ts": MONDAY_NOON,
        **fields,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields are null."""
    schema = schemas.TABLES[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), schemas.TABLES[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def stored_files(folder: Path | str) -> dict[Path, int]:
    """Map each Parquet file under `folder` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    return _sorted(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def run_duckdb_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(query))


def _sorted(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        exact_keys = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_keys + [
            (False, round(value, 6)) for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    actual_schema, expected_schema = (
        [(field.name, str(field.type)) for field in result.schema]
        for result in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}, expected {expected_schema}"
    assert_same_rows(
        *(zip(*result.to_pydict().values()) for result in (actual, expected))
    )


def evaluate(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: Iterable,
    data_type: str = "string",
) -> dict:
    """Evaluate a column expression and return a mapping from each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression(col("value")).alias("result")).collect())
