"""Shared operator utilities: word counts, document keys and Python text UDF helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from pagetide.operators.joins import BloomFilter, union_by_name
from pagetide.sources import scratch

WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the Parquet table `<name>.parquet` from `directory`."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count the words in `text`, where a word is a run of characters not in `WHITE_SPACE`."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("long")


def document_key(*extra_cols: str) -> Column:
    """Build a compact `document` key that distinguishes rows even with null or reused IDs. Sorts by ID, nulls last."""
    content_hash = xxhash64("text", *extra_cols).alias("content")
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", content_hash).alias(
        "document"
    )


def row_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def join_input_rows(
    results_df: DataFrame, input_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate `input_df` on `document` and join it to `results_df`. A left join keeps unmatched input rows."""
    # Matching the join key types avoids a cast in the join, which would shuffle the texts a second time.
    input_df = input_df.withColumn(
        "document", col("document").cast(results_df.schema["document"].dataType)
    )
    return input_df.dropDuplicates(["document"]).join(results_df, "document", how)


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each row's document `text` to `df`. A Bloom filter drops nearly all other texts before the shuffle."""
    return join_input_rows(
        df,
        BloomFilter.of(df, "document").passing(
            docs.select(document_key(), "text"), "document"
        ),
    )


def keep_representatives(docs: DataFrame, linked_df: DataFrame) -> DataFrame:
    """Drop the documents in `linked_df` from `docs`, except for one row per `representative`.

    Rows that a Bloom filter identifies as unlinked are kept without a shuffle; only the rest are shuffled.
    """
    linked_df = scratch.save(linked_df.select("document", "representative").distinct())
    keyed_df = docs.select(document_key(), row_struct())
    bloom_filter = BloomFilter.of(linked_df, "document")
    joined_df = join_input_rows(
        linked_df, bloom_filter.passing(keyed_df, "document"), "left"
    )
    retained_dfs = [
        bloom_filter.stopped(keyed_df, "document"),
        joined_df.where(coalesce("representative", lit(True))),
    ]
    return union_by_name(df.select("row") for df in retained_dfs).select("row.*")


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Iterate over the strings in an Arrow array, treating nulls as empty and replacing invalid UTF-8 bytes."""
    return (
        (text.as_py() or b"").decode(errors="replace")
        for text in texts.cast(pa.binary())
    )


def make_text_udf(
    func: Callable[[str], Any], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each text, in batches and without a shuffle."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_texts(texts)], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))
