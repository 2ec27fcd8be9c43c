"""Skew-resistant joins, orderings and aggregations match their standard Spark equivalents."""

from dataclasses import replace
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lead,
    lit,
    repeat,
    spark_partition_id,
    zeroifnull,
)

from pagetide.functions.times import DateRange
from pagetide.operators import joins, metrics, ordering
from pagetide.operators.components import find_connected_components
from pagetide.operators.joins import Lookup, BloomFilter
from pagetide.operators.reports import declare_unique, report
from pagetide.sources import files, scratch
from tests.support import hit, collect_sorted_rows, table


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(3)
    keys = [rng.choice(["hot", "hot", f"k{index % 40}"]) for index in range(600)]
    rows = [(key, index, rng.choice([None, -1, 5])) for index, key in enumerate(keys)]
    return scratch.save(
        spark.createDataFrame(rows, "key string, number long, amount long")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookups_match_standard_join(spark, skewed, how):
    small_lookup = Lookup.of(
        spark.createDataFrame(
            [(5, "a"), (5, "b"), (None, "c"), (7, None)], "amount long, label string"
        )
    )
    for lookup in (
        small_lookup,
        replace(small_lookup, column_bytes={"label": joins.BROADCAST_BYTES + 1}),
    ):
        expected_df = skewed.join(small_lookup.rows, "amount", how)
        null_safe_df = skewed.join(
            small_lookup.rows, skewed.amount.eqNullSafe(small_lookup.rows.amount), how
        ).drop("amount")
        assert collect_sorted_rows(
            lookup.attach(skewed, "amount", how=how), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
        assert collect_sorted_rows(
            lookup.attach(skewed, "amount", how=how, match_nulls=True).drop("amount")
        ) == collect_sorted_rows(null_safe_df)


def test_salting_is_limited_to_hot_keys_and_scales_with_row_count(spark):
    key_counts_df = spark.createDataFrame(
        [(1, 400), (2, 101), (3, 100), *((key, 1) for key in range(4, 203))],
        "key_hash long, rows long",
    )
    assert collect_sorted_rows(joins._hot_keys(key_counts_df)) == [(1, 4), (2, 2)]
    assert (
        joins._hot_keys(key_counts_df.filter("rows = 1")) is None
        and joins._hot_keys(key_counts_df.limit(0)) is None
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 128)
    ids_df = spark.range(10_000)
    bloom = BloomFilter.of(ids_df.filter("id < 1000"), "id")
    accepted_ids, rejected_ids = (
        {row.id for row in filter_fn(ids_df, "id").collect()}
        for filter_fn in (bloom.passing, bloom.stopped)
    )
    assert (
        set(range(1_000)) < accepted_ids == set(range(10_000)) - rejected_ids
        and len(accepted_ids) < 1_500
    )


def test_rows_with_same_key_and_timestamp_are_split_into_balanced_blocks(
    spark, uncoalesced
):
    hot_key_df = spark.range(8_000).withColumns({"key": lit("hot"), "moment": lit(0)})
    sizes = [
        size
        for _, size in collect_sorted_rows(
            ordering.assign_range_blocks(hot_key_df, "key", ["moment", "id"])
            .groupBy("block")
            .count()
        )
    ]
    assert len(sizes) == 8 and max(sizes) < 1_500


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_lookup_size_uses_uncompressed_bytes(spark, kind):
    compressible_df = spark.range(1_000).select(
        repeat(lit("é"), 500).cast(kind).alias("text")
    )
    assert Lookup.of(compressible_df).size_bytes >= 1_000_000


def test_positions_are_consecutive_across_partitions(skewed, uncoalesced):
    numbered_df = ordering.with_position(skewed, "key", "number")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    expected = [
        (position, *row)
        for position, row in enumerate(collect_sorted_rows(skewed, "key", "number"), 1)
    ]
    assert collect_sorted_rows(numbered_df, "position", "key", "number") == expected


def test_running_totals_and_lead_values_cross_block_boundaries(skewed):
    block = floor(col("number") / 50)
    window = Window.partitionBy("key").orderBy("number")
    totals_df = ordering.with_running_totals(
        skewed, "key", block, ["number"], {"total": col("amount")}
    )
    lead_df = ordering.with_next(skewed, "key", block, ["number"], "number")
    expected_df = skewed.withColumns(
        {
            "total": zeroifnull(F.sum("amount").over(window)),
            "to": lead("number").over(window),
        }
    )
    assert collect_sorted_rows(totals_df, "number", "total") == collect_sorted_rows(
        expected_df, "number", "total"
    )
    assert collect_sorted_rows(lead_df, "number", "next.number") == collect_sorted_rows(
        expected_df, "number", "to"
    )


def test_connected_components_of_long_paths_and_star_graphs(spark):
    shuffled_nodes = Random(3).sample(range(100, 160), 60)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(40)),
        *((299, node) for node in range(200, 300)),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == [
        (node, node // 100 * 100)
        for node in [*range(1, 41), *range(101, 160), *range(201, 300)]
    ]


def test_report_deduplicates_hits_and_keeps_groups_with_zero_metrics(spark):
    view = hit()
    zero_metrics_hit = hit(
        page_title=None, event_name="scroll", engagement_seconds=None, user_id=None
    )
    hits_df = table(
        spark,
        "hits",
        [
            view,
            view,
            hit(engagement_seconds=-3),
            hit(user_id=2, event_name="scroll"),
            zero_metrics_hit,
        ],
    )
    report_metrics = [
        metrics.page_views(),
        metrics.total_users(),
        metrics.engagement_seconds(),
    ]
    expected = [("Home - Example", 2, 2, 17), (None, 0, 0, 0)]
    assert (
        collect_sorted_rows(report(hits_df, ["page_title"], report_metrics)) == expected
    )
    assert (
        collect_sorted_rows(
            report(declare_unique(hits_df.distinct()), ["page_title"], report_metrics)
        )
        == expected
    )


def test_report_filters_by_date_range_and_title(spark):
    daily_hits = [
        hit(timedelta(days), page_title=title)
        for days in range(4)
        for title in ("A", "a", None)
    ]
    hits_df = table(spark, "hits", daily_hits)
    titles = Lookup.of(
        spark.createDataFrame([("A",), ("A",), (None,)], "page_title string")
    )
    dates = DateRange(date(2024, 2, 6), date(2024, 2, 7))
    assert collect_sorted_rows(
        report(
            hits_df, ["page_title"], [metrics.page_views()], dates=dates, titles=titles
        )
    ) == [("A", 2)]


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert scratch.new_path(spark, "table").startswith(
        spark.conf.get(scratch.CHECKPOINT_KEY)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_local_scratch_directory_is_rejected_on_cluster(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_KEY):
        scratch._temporary_folder(master)


def test_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        ids_df = scratch.save(spark.range(3))
        intermediate_files.extend(ids_df.inputFiles())
        return ids_df.filter("id > 0")

    assert collect_sorted_rows(
        scratch.save_result_and_cleanup(spark, build_result)
    ) == [(1,), (2,)]
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )
