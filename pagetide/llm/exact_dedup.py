"""Exact deduplication by a 128-bit hash, verified byte by byte. Only built-in DataFrame functions are used.

Hashes are counted first. Documents with a unique hash are marked without a shuffle; only the others are shuffled,
and grouped by both hash and content, so that a hash collision can't merge different texts. Skewed groups are
partially aggregated before the shuffle, and their rows are salted across tasks in proportion to group size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    row_number,
    struct,
    unhex,
)

from pagetide.llm.documents import WHITE_SPACE, row_struct, text_or_empty
from pagetide.operators.joins import BloomFilter, salted_join, union_by_name
from pagetide.sources import scratch

# Maximum number of rows per hash to process in a single task. Does not affect results.
SMALL_GROUP_ROWS = 100


def remove_whitespace() -> Column:
    """Return the text with all whitespace removed, so that texts differing only in whitespace compare equal."""
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )


def content_hash(content: Column) -> Column:
    """Return the 128-bit MD5 digest used to group documents."""
    return unhex(md5(content))


def mark_exact_duplicates(
    docs: DataFrame, content: Column | None = None, preference: Column | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, the `kept` flag and binary `content` for every row.

    Rows are duplicates if their `content` (the text by default) is equal. Null content is treated as empty, so null
    and empty texts form one group. The row with the highest numeric `preference` is kept, with nulls ranked last and
    ties broken by the smallest id. Fully identical rows are deduplicated too: exactly one row per group is kept.
    """
    marked = _mark_duplicates(docs, content, preference)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "content")


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, preference: Column | None = None
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` keeps, with all their columns."""
    return (
        _mark_duplicates(docs, content, preference, row_struct())
        .filter("kept")
        .select("row.*")
    )


def _mark_duplicates(
    docs: DataFrame,
    content: Column | None,
    preference: Column | None,
    *extra_cols: Column,
) -> DataFrame:
    def hash_rows(rows: DataFrame) -> DataFrame:
        return rows.select(
            "doc_id",
            coalesce(col("text") if content is None else content, lit(""))
            .cast("binary")
            .alias("content"),
            (lit(0) if preference is None else preference).alias("preference"),
            *extra_cols,
        ).withColumn("hash", content_hash(col("content")))

    hashes = scratch.save(hash_rows(docs).select("doc_id", "hash"))
    counts = scratch.save(hashes.groupBy("hash").count().filter(col("count") > 1))
    # Filter by id before computing the content to avoid hashing unique texts a second time.
    duplicate_filter = BloomFilter.of(
        BloomFilter.of(counts, "hash").passing(hashes, "hash"), "doc_id"
    )
    skew_filter = BloomFilter.of(counts.filter(col("count") > SMALL_GROUP_ROWS), "hash")

    # All rows sharing a hash take the same branch, so Bloom filter false positives only cost extra work.
    unique_marks = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    rows = docs.select("doc_id", row_struct())
    candidates, unique = (
        hash_rows(filter_fn(rows, "doc_id").select("row.*"))
        for filter_fn in (duplicate_filter.passing, duplicate_filter.stopped)
    )
    return union_by_name(
        [
            unique.withColumns(unique_marks),
            _mark_small_groups(skew_filter.stopped(candidates, "hash")),
            _mark_skewed_groups(skew_filter.passing(candidates, "hash")),
        ]
    )


def _dedup_sort_key(*tiebreakers: str) -> Column:
    """Return a struct sort key that orders the row to keep first."""
    preference_keys = [
        isnull("preference").alias("unrated"),
        (-col("preference")).alias("rank"),
    ]
    return struct(
        *preference_keys, isnull("doc_id").alias("unnamed"), "doc_id", *tiebreakers
    )


def _mark_small_groups(rows: DataFrame) -> DataFrame:
    ordered_window = Window.partitionBy("hash", "content").orderBy(_dedup_sort_key())
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "keep_id": first("doc_id").over(group_window),
            "group_size": count("*").over(group_window),
            "kept": row_number().over(ordered_window) == 1,
        }
    )


def _mark_skewed_groups(rows: DataFrame) -> DataFrame:
    # Materialize `serial` so that it is a stable tiebreaker for otherwise identical rows.
    rows = scratch.save(rows.withColumn("serial", monotonically_increasing_id()))
    min_sort_key = F.min(_dedup_sort_key("serial")).alias("first")
    groups = scratch.save(
        rows.groupBy("hash", "content").agg(
            min_sort_key, count("*").alias("group_size")
        )
    )
    members = rows.select("hash", "content", "serial")
    marks = salted_join(
        members, groups, ["hash", "content"], counted_in="group_size"
    ).select(
        "serial",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("first.serial") == col("serial")).alias("kept"),
    )
    return rows.join(marks, "serial").drop("serial")
