"""Test that the inverted-index join finds the same connected components as an all-pairs comparison."""

from random import Random

import numpy as np
import pytest

from pagetide.llm import candidates, confirmation, near_dedup, queries, sql
from pagetide.llm.near_dedup import (
    NearDuplicateConfig,
    mark_near_duplicates,
    drop_near_duplicates,
)
from pagetide.llm.overlaps import Postings
from pagetide.operators.joins import Lookup
from pagetide.sources import scratch
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
    sql_over_documents,
    with_changed_words,
)
from tests.support import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    sample_folder,
)

FOUR_WORD_SHINGLES = NearDuplicateConfig(shingle_words=4)


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 4]) for start in range(max(len(words) - 3, 1))}
        if words
        else set()
    )


def brute_force_near_dedup(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if left and 5 * len(left & right) >= 4 * len(left | right)
        }
        for left in shingle_sets
    ]
    for index, row in enumerate(rows):
        component = {index}
        while (
            expanded := component.union(*(neighbors[member] for member in component))
        ) != component:
            component = expanded
        min_doc_id = min(
            (rows[member][0] for member in component if rows[member][0] is not None),
            default=None,
        )
        yield row[0], len(shingle_sets[index]), min_doc_id, row[0] == min_doc_id


@pytest.fixture(scope="module")
def corpus():
    """Return unrelated texts, tight and loose clusters, a chain, a shared passage, and pairs around Jaccard 0.8."""
    rng = Random(2)
    numbered_words = [f"w{i}" for i in range(400)]
    texts = [
        *(generate_text(seed) for seed in range(30)),
        *(
            with_changed_words(
                generate_text(50, 200), rng.sample(range(200), rng.randint(0, 7))
            )
            for _ in range(90)
        ),
        *(
            with_changed_words(
                generate_text(51, 300), rng.sample(range(300), 6), f"m{variant}x"
            )
            for variant in range(90)
        ),
        *(" ".join(numbered_words[start : start + 100]) for start in range(0, 300, 6)),
        *(
            f"{generate_text(52, 90)} {generate_text(seed, 14)}"
            for seed in range(60, 100)
        ),
        *(" ".join(reversed(numbered_words[:length])) for length in (83, 103)),
        *(" ".join(numbered_words[: 2 * length : 2]) for length in (83, 104)),
        *[
            generate_text(0),
            generate_text(1).replace(" ", "\n "),
            "two words",
            "TWO  words",
            "two words more",
            "É",
            "é",
            "",
            " ",
        ],
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("limit", [4, 32, 1_000])
def test_components_match_brute_force_across_size_limits(
    spark, corpus, monkeypatch, limit
):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", limit)
    monkeypatch.setattr(candidates, "CROWDED_BUCKET", limit)
    monkeypatch.setattr(candidates, "BLOCK_SIGNATURES", 2 * limit)
    monkeypatch.setattr(confirmation, "LARGE_GROUP", limit)
    monkeypatch.setattr(confirmation, "BLOCK_SETS", 4 * limit)
    assert collect_sorted_rows(
        mark_near_duplicates(frame(spark, corpus), FOUR_WORD_SHINGLES)
    ) == list(brute_force_near_dedup(corpus))


def test_candidate_filtering_retains_pairs_meeting_collision_threshold(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(near_dedup, "SHORT_LIST", len(corpus))
    sketches = scratch.save(
        near_dedup._compute_sketches(frame(spark, corpus), FOUR_WORD_SHINGLES).filter(
            "size > 0"
        )
    )
    candidate_pairs = set(
        collect_sorted_rows(
            near_dedup._build_candidate_clusters(sketches, FOUR_WORD_SHINGLES).filter(
                "node != group"
            )
        )
    )

    nodes, keys = map(np.array, zip(*collect_sorted_rows(sketches, "node", "keys")))
    full_key_pairs, top_byte_pairs = (
        {
            (nodes[i], nodes[j])
            for i, j in np.argwhere(
                np.tril(collisions >= FOUR_WORD_SHINGLES.needed, -1)
            )
        }
        for collisions in (
            (values[:, None] == values).sum(axis=2) for values in (keys, keys >> 56)
        )
    )
    assert (
        len(full_key_pairs) > 1_000
        and full_key_pairs <= candidate_pairs <= top_byte_pairs
    )


def test_prefixes_exclude_shared_passage(spark):
    docs = frame(
        spark,
        [
            (seed, f"{generate_text(0, 60)} {generate_text(seed, 100)}")
            for seed in range(1, 300)
        ],
    )
    assert near_dedup._compute_prefixes(
        scratch.save(near_dedup._compute_sketches(docs, FOUR_WORD_SHINGLES)),
        FOUR_WORD_SHINGLES.needed,
        4,
    ).isEmpty()


def test_loose_cluster_avoids_redundant_screening_without_losing_pairs(
    spark, monkeypatch
):
    rng = Random(6)
    tiling_inputs = []
    original_in_tiles = candidates.in_tiles
    texts = [
        with_changed_words(
            generate_text(51, 300), rng.sample(range(300), 14), f"m{variant}x"
        )
        for variant in range(400)
    ]
    monkeypatch.setattr(
        candidates,
        "in_tiles",
        lambda df, *args: tiling_inputs.append(df) or original_in_tiles(df, *args),
    )
    sketches = scratch.save(
        near_dedup._compute_sketches(
            frame(spark, list(enumerate(texts))), FOUR_WORD_SHINGLES
        )
    )
    nodes, keys = map(np.array, zip(*collect_sorted_rows(sketches, "node", "keys")))
    clusters_by_node = {node: set() for node in nodes}
    for node, group in near_dedup._build_candidate_clusters(
        sketches, FOUR_WORD_SHINGLES
    ).collect():
        clusters_by_node[node].add(group)

    colliding_pairs = np.argwhere(
        np.tril((keys[:, None] == keys).sum(axis=2) >= FOUR_WORD_SHINGLES.needed, -1)
    )
    assert len(colliding_pairs) > 100 and all(
        clusters_by_node[left] & clusters_by_node[right]
        for left, right in nodes[colliding_pairs]
    )
    assert tiling_inputs[0].count() < 5 * len(texts)


def test_node_in_multiple_buckets_is_joined_to_leader_once(spark, monkeypatch):
    join_row_counts = []
    original_attach = Lookup.attach

    def attach_and_count(self, large_df, *keys, **options):
        joined_df = original_attach(self, large_df, *keys, **options)
        if keys == ("leader",):
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(Lookup, "attach", attach_and_count)
    columns = (
        "id div 100 AS group",
        "id % 100 AS node",
        "X'00' AS signature",
        "0L AS leader",
    )
    merged_df = candidates._merge_buckets(
        spark.range(5000).selectExpr(*columns, "id % 100 < 90 AS settled")
    )
    assert collect_sorted_rows(merged_df, "group", "node", "settled") == [
        (0, node, node < 90) for node in range(100)
    ]
    assert max(join_row_counts) <= 100


def test_handles_edge_cases_and_empty_input(odd, empty):
    assert_same_rows(
        collect_sorted_rows(mark_near_duplicates(odd, FOUR_WORD_SHINGLES)),
        brute_force_near_dedup(EDGE_CASE_DOCUMENTS),
    )
    assert mark_near_duplicates(empty).collect() == []


def test_deduplication_without_broadcast_preserves_all_columns(
    odd, nothing_fits_a_broadcast
):
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for index, row in enumerate(EDGE_CASE_DOCUMENTS)
        if index not in (1, 10)
    ]
    assert_same_rows(collect_sorted_rows(drop_near_duplicates(odd)), expected)


def test_match_threshold_bounds_false_negative_rate():
    probabilities = np.polynomial.polynomial.polypow([0.2, 0.8], 128)
    min_matches = NearDuplicateConfig().needed
    assert (
        probabilities[:min_matches].sum()
        <= 1e-6
        < probabilities[: min_matches + 1].sum()
    )
    assert NearDuplicateConfig(threshold=1).needed == 128
    with pytest.raises(ValueError, match="miss rate"):
        NearDuplicateConfig(threshold=0.05)


def test_overlaps_match_intersection_sizes_for_common_and_rare_values():
    rng = np.random.default_rng(4)
    sets = [
        np.unique(rng.zipf(1.2, size)).astype(np.uint64)
        for size in rng.integers(0, 400, 150)
    ]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[50:]] for left in sets[:60]
    ]
    assert Postings(sets[:60]).overlaps(Postings(sets[50:])).tolist() == expected


@pytest.mark.samples
def test_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.01")
    actual = queries.near_duplicate_components(spark, folder).toArrow()
    assert_same_table(actual, sql_over_documents(sql.NEAR_DUPLICATE_COMPONENTS, folder))
