"""Test that fingerprints estimate Jaccard similarity and similarity joins match an all-pairs comparison."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from pagetide.llm import candidates, confirmation, queries, sql
from pagetide.llm.fingerprints import (
    fingerprint,
    estimate_jaccard,
    find_near_duplicates,
    with_fingerprints_in_order,
)
from pagetide.llm.jaccard_join import (
    BAND_ROWS,
    PERMUTATIONS,
    BayesianPairFilter,
    compute_threshold_posteriors,
    drop_near_duplicates,
    jaccard_join,
)
from pagetide.llm.minhash import MinHasher
from pagetide.operators import joins
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
    sql_over_documents,
    with_changed_words,
    split_words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    sample_folder,
)

LINK_COLUMNS = ("doc_id", "class_id", "n_links")


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_similarity(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    neighbors = [
        {j for j, right in enumerate(shingle_sets) if jaccard(left, right) >= 0.8}
        for left in shingle_sets
    ]
    for row, direct_neighbors in zip(rows, neighbors):
        component = direct_neighbors
        while (
            expanded := set().union(*(neighbors[member] for member in component))
        ) != component:
            component = expanded
        doc_ids = [
            rows[member][0] for member in component if rows[member][0] is not None
        ]
        yield row[0], min(doc_ids, default=None), len(direct_neighbors) - 1


@pytest.fixture(scope="module")
def corpus():
    """Return unrelated texts, a large near-duplicate cluster, a chain, a shared passage, and pairs around Jaccard 0.8."""
    rng = Random(1)
    numbered_words = [f"w{i}" for i in range(105)]
    texts = [
        *(generate_text(seed) for seed in range(30)),
        *(
            with_changed_words(
                generate_text(50, 200), rng.sample(range(200), rng.randint(0, 4))
            )
            for _ in range(120)
        ),
        *(
            with_changed_words(generate_text(51, 200), range(0, 6 * step, 6))
            for step in range(0, 30, 3)
        ),
        *(
            f"{generate_text(52, 90)} {generate_text(seed, 20)}"
            for seed in range(60, 100)
        ),
        *(" ".join(numbered_words[:length]) for length in (84, 104)),
        *(" ".join(reversed(numbered_words[:length])) for length in (84, 105)),
        *[
            generate_text(0).upper(),
            generate_text(1).replace(" ", "\n "),
            "two words",
            "two  words",
            "two other words",
        ],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def patch_block_size(monkeypatch, size):
    monkeypatch.setattr(candidates, "CROWDED_BUCKET", size)
    monkeypatch.setattr(candidates, "BLOCK_SIGNATURES", 4 * size)
    monkeypatch.setattr(confirmation, "LARGE_GROUP", size)
    monkeypatch.setattr(confirmation, "BLOCK_SETS", size)


def record_results(monkeypatch, module, name):
    """Spy on a function and return a list that collects its return values during the test."""
    results, original_func = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original_func(*args)) or results[-1]
    )
    return results


@pytest.mark.parametrize("block", [3, 128])
def test_join_matches_brute_force_across_block_sizes(spark, corpus, monkeypatch, block):
    patch_block_size(monkeypatch, block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        actual = collect_sorted_rows(jaccard_join(frame(spark, corpus)))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == [
        (*row, row[0] == row[1]) for row in brute_force_similarity(corpus)
    ]


def test_link_in_multiple_groups_is_counted_once(spark, corpus, monkeypatch):
    monkeypatch.setattr(confirmation, "_MERGING_PASSES", 0)
    assert collect_sorted_rows(
        jaccard_join(frame(spark, corpus)), *LINK_COLUMNS
    ) == list(brute_force_similarity(corpus))


def test_templated_pages_are_fetched_once_and_compared_as_deltas(spark, monkeypatch):
    rng, template = Random(5), generate_text(72, 300)
    rows = [
        (doc_id, with_changed_words(template, rng.sample(range(300), 5), f"p{doc_id}w"))
        for doc_id in range(600)
    ]
    fetched_dfs, tiled_dfs = (
        record_results(monkeypatch, confirmation, name)
        for name in ("with_texts", "in_tiles")
    )

    actual = collect_sorted_rows(jaccard_join(frame(spark, rows)), *LINK_COLUMNS)
    assert actual == list(brute_force_similarity(rows)) and 0 < sum(
        link_count for *_, link_count in actual
    ) < len(rows)
    assert [df.count() for df in fetched_dfs] == [len(rows)]
    text_count, row_count, max_delta_size = (
        tiled_dfs[0].agg(count("text"), count("*"), F.max("size")).first()
    )
    assert (text_count, row_count) == (0, 4 * len(rows)) and max_delta_size <= 55


def test_deduplication_with_cores_keeps_lowest_id_per_cluster(
    spark, corpus, monkeypatch
):
    patch_block_size(monkeypatch, 3)
    retained_ids = collect_sorted_rows(
        drop_near_duplicates(frame(spark, corpus)), "doc_id"
    )
    assert retained_ids == sorted(
        {(class_id,) for _, class_id, _ in brute_force_similarity(corpus)}
    )


def test_unique_rows_are_retained_despite_prefilter_false_positives(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    retained_ids = collect_sorted_rows(
        drop_near_duplicates(frame(spark, corpus)), "doc_id"
    )
    assert retained_ids == sorted(
        {(class_id,) for _, class_id, _ in brute_force_similarity(corpus)}
    )


def test_large_near_duplicate_cluster_is_counted_without_self_join(spark, monkeypatch):
    texts = [f"{generate_text(70, 200)} ending{i % 300}" for i in range(330)]
    rows = list(enumerate([*texts, with_changed_words(texts[0], [20, 60, 100])]))
    screening_dfs, verification_dfs = (
        record_results(monkeypatch, module, "in_tiles")
        for module in (candidates, confirmation)
    )
    patch_block_size(monkeypatch, 3)

    assert collect_sorted_rows(jaccard_join(frame(spark, rows)), *LINK_COLUMNS) == list(
        brute_force_similarity(rows)
    )
    assert (
        sum(df.count() for df in screening_dfs + verification_dfs)
        < len(rows) * PERMUTATIONS // BAND_ROWS
    )


@pytest.mark.parametrize("join", [jaccard_join, drop_near_duplicates])
def test_near_duplicates_form_core_without_original_document(spark, monkeypatch, join):
    rows = [
        (position, with_changed_words(generate_text(71, 120), [position]))
        for position in range(5, 115)
    ]
    core_results = record_results(monkeypatch, confirmation, "_with_cores")
    patch_block_size(monkeypatch, 3)

    result = join(frame(spark, rows))
    if join is jaccard_join:
        assert collect_sorted_rows(result, *LINK_COLUMNS) == list(
            brute_force_similarity(rows)
        )
    else:
        assert collect_sorted_rows(result, "doc_id") == [(5,)]
    assert [cores.count() for _, cores in core_results] == [len(rows)]


def test_fingerprint_banding_matches_brute_force(spark, corpus):
    rows = corpus + [
        (None if doc_id is None else -doc_id - 1, text)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(
        collect_sorted_rows(find_near_duplicates(frame(spark, rows))),
        brute_force_similarity(rows),
    )


def test_handles_edge_cases_and_empty_input(odd, empty):
    assert_same_rows(
        collect_sorted_rows(jaccard_join(odd), *LINK_COLUMNS),
        brute_force_similarity(EDGE_CASE_DOCUMENTS),
    )
    assert jaccard_join(empty).collect() == []


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd):
    deduplicated_df = drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df),
        [
            (*EDGE_CASE_DOCUMENTS[index], *CONFLICTING_COLUMNS)
            for index in (0, 2, 3, 6, 7, 8, 9)
        ],
    )


def test_posterior_matches_numerical_integration():
    similarities = (np.arange(200_000) + 0.5) / 200_000
    for matches, posterior in enumerate(compute_threshold_posteriors(0.8, 32)):
        likelihood = similarities**matches * (1 - similarities) ** (32 - matches)
        assert posterior == pytest.approx(
            likelihood[similarities >= 0.8].sum() / likelihood.sum(), rel=1e-4
        )


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.3, 0, 0), (0.5, 0, 0.01), (0.8, 0.9995, 1)]
)
def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold(
    similarity, least, most
):
    signatures = np.vstack(
        [np.zeros(160), np.random.default_rng(2).random((20_000, 160)) >= similarity]
    )
    left, _ = BayesianPairFilter(0.8, 1e-6, 160)(
        signatures, np.arange(1, 20_001), np.zeros(20_000, int)
    )
    assert least <= len(left) / 20_000 <= most


def test_signatures_estimate_similarity_without_bias():
    hasher, z_scores = MinHasher(), []
    for seed in range(300):
        texts = generate_text(seed, 400), with_changed_words(
            generate_text(seed, 400), range(0, 400, 8 + seed % 40)
        )
        left, right = (hasher.signature(hasher.shingles(text)) for text in texts)
        similarity = jaccard(*map(shingles, texts))
        z_scores.append(
            (np.mean(left == right) - similarity)
            / np.sqrt(similarity * (1 - similarity) / 128)
        )
    assert abs(np.mean(z_scores)) < 0.2 and 0.8 < np.std(z_scores) < 1.2


def test_fingerprints_cover_full_text_of_edge_case_rows(odd, empty):
    second_half = expr("substring(text, length(text) div 2)")
    rows = odd.select(
        "text",
        fingerprint().alias("own"),
        estimate_jaccard(fingerprint(), fingerprint(second_half)),
    ).collect()
    assert len({tuple(row.own) for row in rows}) == len(
        {frozenset(shingles(row.text)) for row in rows}
    )
    assert all(len(row.own) == 128 for row in rows)
    assert [row[2] for row in rows if len(split_words(row.text)) > 1_000] == [
        pytest.approx(0.5, abs=0.15)
    ]
    assert empty.select(fingerprint()).collect() == []


def test_next_fingerprint_is_correct_across_batch_boundaries(spark, odd, empty):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 5)
    try:
        ordered_df = odd.withColumns(
            {"expected": fingerprint(), "next_fingerprint": lit(1)}
        ).coalesce(1)
        rows = with_fingerprints_in_order(ordered_df, hash="text").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [row.expected for row in rows]
    assert [(row.hash, row.next_fingerprint) for row in rows] == list(
        zip(expected, [*expected[1:], None])
    )
    assert (
        len(rows) == len(EDGE_CASE_DOCUMENTS)
        and with_fingerprints_in_order(empty, own="text").collect() == []
    )


@pytest.mark.samples
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, sql.SIMILAR_DOCUMENTS),
        (queries.fingerprint_near_copies, sql.FINGERPRINT_NEAR_DUPLICATES),
    ],
    ids=["similar_documents", "fingerprint_near_copies"],
)
def test_queries_match_reference_sql(spark, query, statement):
    folder = sample_folder("sf0.01")
    assert_same_table(
        query(spark, folder).toArrow(), sql_over_documents(statement, folder)
    )
