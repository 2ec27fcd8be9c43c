"""Test that source mixing meets its targets using guaranteed copies plus a fixed-size Pareto sample."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from pagetide.llm import queries
from pagetide.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix, sample_mix
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_folder


def weights(spark, **by_source):
    return spark.createDataFrame(list(by_source.items()), "source string, weight int")


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = frame(
        spark, [(1, "", source) for source in (None, "b", "🌱", "B", "\uff5e", "", "b")]
    )
    expected = [("", 1), ("B", 2), ("b", 3), ("\uff5e", 1), ("🌱", 2), (None, 3)]
    assert collect_sorted_rows(assign_cyclic_weights(docs, (1, 2, 3))) == expected


def test_shortfall_from_exhausted_sources_is_redistributed_iteratively(spark):
    counts = {"tiny": 1, "small": 9, "large": 60, "middle": 20, "unwanted": 10}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = frame(
        spark, [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    )
    plan = plan_mix(docs, weights(spark, tiny=1, small=1, large=1, middle=1, absent=5))
    by_source = plan.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.min("copies"), F.max("copies")
    )
    assert collect_sorted_rows(by_source) == [
        ("large", 600, 350, 350, 0, 1),
        ("middle", 200, 350, 350, 1, 2),
        ("small", 90, 270, 270, 3, 3),
        ("tiny", 10, 30, 30, 3, 3),
        ("unwanted", 100, 0, 0, 0, 0),
    ]
    assert not uses_python_udf(plan)


def test_sample_has_fixed_size_and_respects_inclusion_odds(spark):
    docs = frame(spark, [(doc_id, "three words here", "a") for doc_id in range(6_000)])
    propensity = when(col("doc_id") % 2 == 0, 4).otherwise(1)

    def sample_ids(df, seed):
        plan = plan_mix(
            df, weights(spark, a=1), budget=0.35, propensity=propensity, seed=seed
        )
        return {row.doc_id for row in plan.where("copies = 1").collect()}

    first_sample = sample_ids(docs, seed=0)
    second_sample = sample_ids(docs, seed=1)
    assert first_sample == sample_ids(docs.repartition(3), seed=0) != second_sample
    assert len(first_sample) == len(second_sample) == 2_100
    # Inclusion probabilities of 1/2 and 1/5 have an odds ratio of 4 and a mean of 0.35.
    assert Counter(doc_id % 2 for doc_id in first_sample) == pytest.approx(
        {0: 1_500, 1: 600}, abs=60
    )


def test_sample_selects_rows_with_smallest_pareto_keys(spark):
    docs = frame(spark, [(doc_id, "three words here", "a") for doc_id in range(500)])
    plan = plan_mix(
        docs, weights(spark, a=1), budget=2.3, propensity=col("doc_id") % 4 + 1, seed=9
    )
    rows = collect_sorted_rows(
        plan.withColumn("drawn", xxhash64(lit(9), "document")),
        "doc_id",
        "copies",
        "drawn",
    )

    def pareto_key(row):
        uniform = row[2] % 2**64 / 2**64
        return uniform / (1 - uniform) / (row[0] % 4 + 1)

    assert [copies for _, copies, _ in sorted(rows, key=pareto_key)] == [3] * 150 + [
        2
    ] * 350


def test_plan_and_apply_handle_edge_case_rows_and_preserve_columns(odd):
    plan = plan_mix(odd, assign_cyclic_weights(odd, (1, 2, 3)))
    plan_rows = plan.collect()
    expected_sizes = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source) for row in plan_rows], expected_sizes
    )
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan_rows
    )

    mixed = apply_mix(odd, plan)
    rows = mixed.collect()
    assert mixed.columns == odd.columns and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    expected_rows = [
        (row.doc_id, row.size, row.source)
        for row in plan_rows
        for _ in range(row.copies)
    ]
    assert_same_rows(
        [(row.doc_id, len(split_words(row.text)), row.source) for row in rows],
        expected_rows,
    )


def test_sample_mix_matches_plan_without_shuffling_text(spark, capsys):
    docs = frame(
        spark,
        [
            (doc_id, generate_text(doc_id, 5 + doc_id % 40), "aab"[doc_id % 3])
            for doc_id in range(600)
        ],
    )
    options = {"budget": 1.3, "propensity": col("doc_id") % 5, "seed": 7}
    mixed = sample_mix(docs, weights(spark, a=1, b=2), **options)
    plan_rows = plan_mix(docs, weights(spark, a=1, b=2), **options).collect()
    assert Counter(row.doc_id for row in mixed.collect()) == Counter(
        {row.doc_id: row.copies for row in plan_rows}
    )

    mixed.explain()
    assert not re.search(
        r"\bExchange", capsys.readouterr().out
    ) and not uses_python_udf(mixed)


def test_source_with_integer_sampling_rate_yields_only_guaranteed_copies(spark):
    docs = frame(
        spark, [(doc_id, "three words here", "ab"[doc_id % 2]) for doc_id in range(800)]
    )
    copy_counts = Counter(
        row.doc_id for row in sample_mix(docs, weights(spark, a=1)).collect()
    )
    assert copy_counts == dict.fromkeys(range(0, 800, 2), 2)


def test_sampling_cutoff_can_split_duplicates_with_edge_case_rows(spark, odd):
    docs = odd.unionByName(
        with_conflicting_columns(
            frame(spark, [(77, generate_text(77, 200), "repeats")] * 100)
        )
    )
    source_weights = weights(spark, a=1, b=8, repeats=2)
    mixed = collect_sorted_rows(sample_mix(docs, source_weights))
    assert 0 < sum(row[0] == 77 for row in mixed) < 100
    assert_same_rows(
        mixed, collect_sorted_rows(apply_mix(docs, plan_mix(docs, source_weights)))
    )


def test_handles_empty_input_and_null_text(spark, empty):
    assert sample_mix(empty, assign_cyclic_weights(empty, (1, 2))).collect() == []
    assert plan_mix(empty, assign_cyclic_weights(empty, (1, 2))).collect() == []
    null_text_plan = plan_mix(frame(spark, [(1, None, "a")]), weights(spark, a=1))
    assert collect_sorted_rows(
        null_text_plan, "doc_id", "size", "source_size", "target", "taken"
    ) == [(1, 0, 0, 0, 0)]


@pytest.mark.samples
def test_sample_data_meets_source_targets_within_tolerance(spark):
    mix = queries.source_mix(spark, sample_folder("sf0.01")).toPandas()
    by_source = mix.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert by_source.target.sum() == pytest.approx(mix["size"].sum())
    assert list(by_source.taken) == pytest.approx(list(by_source.target), rel=0.03)
    assert (mix.taken <= 3 * mix["size"]).all()
