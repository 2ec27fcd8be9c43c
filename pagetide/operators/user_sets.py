"""Exact user sets stored as sparse bitmaps. Unlike distinct counts, they can be merged across pages and days.

A bitmap has one bit per 64-bit id, including negative ids. Only non-zero words are stored, as rows of `word` (the id
without its six low bits) and `bits`. Merging is a `bit_or` by word, which Spark pre-aggregates in compiled code before
the shuffle and distributes across all tasks regardless of set size. Adjacent ids share a row, and an isolated id takes
16 bytes, compared with 4 KB for one of Spark's fixed-size bitmaps.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from pagetide.functions.times import DateRange
from pagetide.functions.urls import page_url
from pagetide.operators.joins import Lookup, union_by_name
from pagetide.sources import scratch

# Target number of stored bitmap words per block. Does not affect results.
WORDS_PER_BLOCK = 2_000_000


def daily_user_bitmaps(hits: DataFrame) -> DataFrame:
    """Build a user bitmap per `page_url` and `event_date`, dropping hits with a null URL, date or user id."""
    valid_hits = hits.dropna(subset=["full_page_url", "event_date", "user_id"])
    word = shiftright("user_id", 6)
    bit = expr("shiftleft(1L, int(user_id & 63))")
    return union_bitmaps(
        valid_hits.select(
            page_url(), "event_date", word.alias("word"), bit.alias("bits")
        )
    )


def union_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge bitmaps with a bitwise OR, grouping by every column except `bits`."""
    return bitmaps.groupBy(*bitmaps.drop("bits").columns).agg(
        bit_or("bits").alias("bits")
    )


def reach(
    daily_bitmaps: DataFrame,
    page_sets: DataFrame,
    label: str,
    ranges: Sequence[DateRange],
) -> DataFrame:
    """Compute distinct `total_users` per page set and date range, plus `summed_users` summed over URLs and days.

    `page_sets` maps a `label` to each `page_url` in its set and may contain duplicates. The result has one row per
    range for every non-null label, plus one with a null label that represents all pages.

    A popular page belongs to many sets, so its bitmaps are not replicated per set. Instead, each range's users are
    partitioned into blocks, each block is cogrouped with its pages' set memberships, and the block counts are summed.
    """
    spans = list(dict.fromkeys(ranges))
    if not spans:
        raise ValueError("Name at least one range of days.")
    labeled_urls = scratch.save(
        page_sets.select(col(label).alias("label"), "page_url")
        .dropna(subset="label")
        .distinct()
    )
    pages = Lookup.of(
        labeled_urls.select("page_url")
        .distinct()
        .withColumn("page", monotonically_increasing_id())
    )
    matching_spans = array(
        *(when(span.covers(), span_idx) for span_idx, span in enumerate(spans))
    )
    span_bitmaps = daily_bitmaps.withColumn("span", explode(matching_spans)).dropna(
        subset="span"
    )
    summed_users = F.sum(bit_count("bits")).alias("summed_users")

    bitmaps = _split_into_blocks(pages.attach(span_bitmaps, "page_url"), len(spans))
    page_counts = scratch.save(
        bitmaps.groupBy("span", "block", "page").agg(summed_users)
    )
    memberships = Lookup.of(
        pages.attach(labeled_urls, "page_url").select("label", "page")
    ).attach(page_counts, "page")
    all_pages = span_bitmaps.groupBy("span", "word").agg(
        bit_count(bit_or("bits")).alias("total_users"), summed_users
    )
    labels = union_by_name(
        [
            labeled_urls.select("label").distinct(),
            page_sets.sparkSession.range(1, numPartitions=1).select(),
        ]
    )
    label_span_grid = labels.withColumn("span", explode(lit(list(range(len(spans))))))

    partials = union_by_name(
        [_users_by_block(bitmaps, memberships), memberships, all_pages, label_span_grid]
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name) for name in ("total_users", "summed_users")
    )
    return (
        partials.groupBy("label", "span")
        .agg(*totals)
        .select(
            col("label").alias(label),
            lit([span.start for span in spans])[col("span")].alias("start_date"),
            lit([span.end for span in spans])[col("span")].alias("end_date"),
            "total_users",
            "summed_users",
        )
    )


def _split_into_blocks(bitmaps: DataFrame, span_count: int) -> DataFrame:
    """Hash-partition each `span` into blocks of about `WORDS_PER_BLOCK` words. A user is in one `block` per span."""
    word_counts = dict(bitmaps.groupBy("span").count().collect())
    num_blocks = lit(
        [ceil(word_counts.get(span, 1) / WORDS_PER_BLOCK) for span in range(span_count)]
    )[col("span")]
    return bitmaps.select(
        "span",
        pmod(xxhash64("word"), num_blocks).alias("block"),
        "page",
        "word",
        "bits",
    )


def _users_by_block(bitmaps: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count `total_users` per `label` and block. Each membership's `page` must have a bitmap in its block."""

    def count_users(block: pa.Table, block_memberships: pa.Table) -> pa.Table:
        pages, page_idx = np.unique(block["page"].to_numpy(), return_inverse=True)
        words, word_idx = np.unique(block["word"].to_numpy(), return_inverse=True)
        cells, cell_idx = np.unique(
            page_idx * len(words) + word_idx, return_inverse=True
        )
        bits = np.zeros(len(cells), np.int64)
        union = np.zeros(len(words), np.int64)
        np.bitwise_or.at(bits, cell_idx, block["bits"].to_numpy())
        offsets = np.searchsorted(cells, np.arange(len(pages) + 1) * len(words))
        word_positions = cells % len(words)

        page_sets = block_memberships.group_by(
            ["label", "span"], use_threads=False
        ).aggregate([("page", "list")])
        totals = np.zeros(len(page_sets), np.int64)
        for set_idx, set_pages in enumerate(page_sets["page_list"]):
            page_slices = [
                slice(offsets[i], offsets[i + 1])
                for i in np.searchsorted(pages, set_pages.values.to_numpy())
            ]
            for page_slice in page_slices:
                union[word_positions[page_slice]] |= bits[page_slice]
            # Clear each word after counting it to avoid double counting and to reset the union for the next set.
            for page_slice in page_slices:
                totals[set_idx] += int.from_bytes(
                    union[word_positions[page_slice]].tobytes()
                ).bit_count()
                union[word_positions[page_slice]] = 0
        return page_sets.select(["label", "span"]).append_column(
            "total_users", pa.array(totals)
        )

    output_schema = f"label {memberships.schema['label'].dataType.simpleString()}, span int, total_users long"
    grouped_memberships = memberships.select("span", "block", "label", "page").groupBy(
        "span", "block"
    )
    return (
        bitmaps.groupBy("span", "block")
        .cogroup(grouped_memberships)
        .applyInArrow(count_users, output_schema)
    )
