"""Sharding by extendible hashing (Fagin et al., 1979), using only built-in DataFrame functions.

Each shard is named after the hash prefix of its rows. Only buckets over the byte limit are split on the next bit, so
as the corpus grows, only the shards that overflow are renamed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, count
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    isnull,
    lit,
    lpad,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pagetide.llm.documents import row_struct, text_or_empty
from pagetide.operators.joins import Lookup, salted_join
from pagetide.sources import scratch

SHARD_BYTES = 64 * 1024 * 1024
_HASH_BITS = 63
# Each pass uses this many more prefix bits than an even split would need, so another pass is rarely required.
_SPARE_BITS = 2
_SHARD_FIELDS = ("depth", "prefix", "shard_rows", "shard_bytes")


@dataclass(frozen=True)
class _ShardDirectory:
    """Maps each non-empty hash prefix of `depth` bits to a shard. Several entries may share a shard of lower depth."""

    depth: int
    entries: Lookup


def assign_shards(
    docs: DataFrame, max_bytes: int = SHARD_BYTES, size: Column | None = None
) -> DataFrame:
    """Return each row's `doc_id`, `bytes` and `shard`, with the shard's `depth`, `shard_rows` and `shard_bytes`.

    `size` defaults to the UTF-8 byte length of the text; null counts as 0. Rows are hashed by id, or by text if the id
    is null, so hot sources and duplicate texts do not skew the shards. A single document, or rows with the same id,
    cannot be split: if they exceed `max_bytes`, they get a dedicated shard marked `oversized`.
    """
    assigned = _look_up_shards(scratch.save(_hash_documents(docs, size)), max_bytes)
    is_oversized = (col("shard_bytes") > max_bytes).alias("oversized")
    return assigned.select(
        "doc_id", "bytes", "shard", "depth", "shard_rows", "shard_bytes", is_oversized
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = SHARD_BYTES,
    size: Column | None = None,
) -> None:
    """Write each shard from `assign_shards` as one Parquet file under `output_dir/shard=<name>`.

    `output_dir` must not already exist. An input column named `shard` is renamed to the first unused name among
    `former_shard`, `former_shard_2`, `former_shard_3` and so on.
    """
    candidate_names = chain(
        ["former_shard"], (f"former_shard_{suffix}" for suffix in count(2))
    )
    unused_name = next(
        name for name in candidate_names if name not in map(str.lower, docs.columns)
    )
    assigned = _look_up_shards(
        _hash_documents(
            docs.withColumnRenamed("shard", unused_name), size, row_struct()
        ),
        max_bytes,
    )
    sorted_df = assigned.repartition("shard").sortWithinPartitions("shard", "hash")
    sorted_df.select("row.*", "shard").write.partitionBy("shard").parquet(output_dir)


def _hash_documents(
    docs: DataFrame, size: Column | None, *extra_columns: Column
) -> DataFrame:
    doc_hash = shiftrightunsigned(
        xxhash64("doc_id", when(isnull("doc_id"), col("text"))), 64 - _HASH_BITS
    )
    size = octet_length(text_or_empty()) if size is None else greatest(size, lit(0))
    return docs.select(
        "doc_id",
        doc_hash.alias("hash"),
        size.cast("long").alias("bytes"),
        *extra_columns,
    )


def _hash_prefix(column: str, depth: Column | int) -> Column:
    return call_function("shiftright", col(column), _HASH_BITS - lit(depth))


def _look_up_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Add the shard name and metadata to each row, using the first directory that matches its hash prefix."""
    assigned = df.withColumn("found", lit(None))
    for directory in _build_directories(df.select("hash", "bytes"), max_bytes):
        keyed = assigned.withColumn("entry", _hash_prefix("hash", directory.depth))
        joined = directory.entries.attach(keyed, "entry", how="left")
        matched_shard = when(col("depth").isNotNull(), struct(*_SHARD_FIELDS))
        assigned = joined.select(
            *df.columns, coalesce("found", matched_shard).alias("found")
        )
    shard_name = concat(lit("b"), lpad(F.bin("prefix"), col("depth"), "0"))
    return assigned.select(*df.columns, "found.*").withColumn("shard", shard_name)


def _build_directories(df: DataFrame, max_bytes: int) -> list[_ShardDirectory]:
    """Build deeper directories until no bucket needs splitting. Each covers only the previous one's overflow."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be at least 1.")
    directories, depth = [], 0
    largest_bucket_bytes = df.agg(F.sum("bytes")).first()[0] or 0
    while True:
        depth = min(
            depth + ceil(log2(max(largest_bucket_bytes / max_bytes, 1))) + _SPARE_BITS,
            _HASH_BITS,
        )
        needs_split = col("depth").isNull()
        entries, largest_bucket_bytes = scratch.save_and_measure(
            _build_directory_entries(df, depth, max_bytes),
            F.max(when(needs_split, col("entry_bytes"))),
        )
        directories.append(
            _ShardDirectory(
                depth, Lookup.of(entries.filter(~needs_split).drop("entry_bytes"))
            )
        )
        if not largest_bucket_bytes:
            return directories
        overflow_entries = Lookup.of(entries.filter(needs_split).select("entry"))
        df = scratch.save(
            overflow_entries.restrict(
                df.withColumn("entry", _hash_prefix("hash", depth)), "entry"
            )
        )


def _build_directory_entries(df: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each non-empty prefix of `depth` bits to its shard: the shallowest enclosing bucket that needs no split."""
    entries = df.groupBy(_hash_prefix("hash", depth).alias("entry")).agg(
        F.count("*").alias("entry_rows"),
        F.sum("bytes").alias("entry_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    entry_prefixes = (
        scratch.save(entries)
        .withColumn("depth", explode(sequence(lit(0), lit(depth))))
        .withColumn("prefix", _hash_prefix("lowest", col("depth")))
    )
    valid_buckets = (
        entry_prefixes.groupBy("depth", "prefix")
        .agg(
            F.sum("entry_rows").alias("shard_rows"),
            F.sum("entry_bytes").alias("shard_bytes"),
            (F.min("lowest") == F.max("highest")).alias("indivisible"),
        )
        .filter((col("shard_bytes") <= max_bytes) | col("indivisible"))
    )
    shard = F.min(when(col("shard_rows").isNotNull(), struct(*_SHARD_FIELDS))).alias(
        "shard"
    )
    candidates = salted_join(entry_prefixes, valid_buckets, ["depth", "prefix"], "left")
    return (
        candidates.groupBy("entry", "entry_bytes")
        .agg(shard)
        .select("entry", "entry_bytes", "shard.*")
    )
