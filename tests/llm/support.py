"""Synthetic documents and helpers for the LLM tests."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """row document content hash kept keep_id size copies score predicted rank bucket shard bytes depth start
length node serial weight target class_id host path rule verdict n_tokens count place cut _salt _word _block""".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate deterministic text made of synthetic words."""
    rng = Random(seed)
    syllables = "ba ce di fo gu la me ni po ru sa te vi wo zu é ü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + [",", "."]) for word in words)


def with_changed_words(
    text: str, positions: Iterable[int], prefix: str = "changed"
) -> str:
    """Replace the word at each given position with `prefix` followed by its index."""
    changed_positions = set(positions)
    return " ".join(
        f"{prefix}{index}" if index in changed_positions else word
        for index, word in enumerate(text.split())
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1), "a"),
    (1, generate_text(1), "a"),
    (1, generate_text(2), "b"),
    (2, None, "a"),
    (3, "", None),
    (4, " \t\r\n\x0b\x0c", "b"),
    (5, "水 🌱\u00a0x\u0085y \x00", "É"),
    (-6, generate_text(3, 30_000), "b"),
    (2**63 - 1, "x" * 200_000, None),
    (None, generate_text(4), "a"),
    (None, generate_text(1), None),
    (None, None, None),
]


def frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, filling missing trailing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`, with the name as its value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def uses_python_udf(df: DataFrame) -> bool:
    """Return whether the physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def sql_over_documents(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the documents table in `folder`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        return pa.table(connection.sql(query))
