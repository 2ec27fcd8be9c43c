"""Test importance resampling against a pure Python reference implementation."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from math import floor, log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import hashed_features, queries
from pagetide.llm.hashed_features import FeatureHasher, crc32
from pagetide.llm.resampling import apply_resample, fit_importance, plan_resample
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    frame,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_folder

PLAN_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def buckets(text, hasher):
    tokens = words(text)
    ngram_sizes = range(hasher.shortest, hasher.longest + 1)
    ngrams = (
        tokens[start : start + size]
        for size in ngram_sizes
        for start in range(len(tokens) - size + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % hasher.buckets for ngram in ngrams]


def reference_resample(rows, target, hasher=FeatureHasher(), percent=10):
    corpus_counts, target_counts = (
        Counter(bucket for row in table for bucket in buckets(row[1], hasher))
        for table in (rows, target)
    )
    corpus_total = corpus_counts.total() + hasher.buckets
    target_total = target_counts.total() + hasher.buckets
    scored_rows = []
    for doc_id, text, *_ in rows:
        doc_buckets = buckets(text, hasher)
        ratios = [
            (target_counts[bucket] + 1)
            * corpus_total
            / ((corpus_counts[bucket] + 1) * target_total)
            for bucket in doc_buckets
        ]
        weight = sum(floor(1000 * log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        score = weight + floor(-1000 * log(-log((id_hash + 0.5) / 2**32)))
        scored_rows.append(
            (
                (len(words(text)) < 20, -score, doc_id is None, doc_id),
                (doc_id, len(ratios), weight, score),
            )
        )
    sample_size = sum(not sort_key[0] for sort_key, _ in scored_rows) * percent // 100
    sorted_rows = sorted(scored_rows, key=lambda pair: pair[0])
    return [
        (*row, rank if rank <= sample_size else None)
        for rank, (_, row) in enumerate(sorted_rows, 1)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=6) | st.binary(min_size=60, max_size=300)))
def test_vectorized_crc32_matches_zlib(values):
    assert crc32(
        pa.array([b"skipped", *values], pa.large_binary())[1:]
    ).tolist() == list(map(zlib.crc32, values))


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aZ09 _`/:{\x00\x7fÉ水\n")),
    st.integers(1, 3),
    st.integers(0, 2),
)
def test_ngrams_do_not_cross_document_boundaries(texts, min_length, extra_length):
    hasher = FeatureHasher(97, min_length, min_length + extra_length)
    actual = [
        (count, sorted(bucket_ids[doc_indices == index]))
        for word_counts, doc_indices, bucket_ids in hasher.slabs(
            pa.array(texts, pa.string())
        )
        for index, count in enumerate(word_counts)
    ]
    assert actual == [
        (len(words(text)), sorted(buckets(text, hasher))) for text in texts
    ]


def test_ties_are_broken_by_lowest_id_with_small_chunks(
    spark, monkeypatch, uncoalesced
):
    monkeypatch.setattr(hashed_features, "SLAB_BYTES", 5_000)
    rows = [(i - 900, generate_text(i % 7, 18 + i % 5)) for i in range(3_000)]
    target = [(1, generate_text(3, 20))]
    docs = frame(spark, rows).repartition(3)
    hasher = FeatureHasher(500, 1, 2)
    plan = collect_sorted_rows(
        plan_resample(
            docs, fit_importance(docs, frame(spark, target), hasher), percent=40
        ),
        *PLAN_COLUMNS,
    )
    assert_same_rows(plan, reference_resample(rows, target, hasher, percent=40))
    assert max(Counter(score for *_, score, rank in plan if rank).values()) > 1


def test_oversamples_documents_similar_to_target(spark):
    def generate_topic_text(seed):
        return " ".join(f"topic{(seed * step) % 50}" for step in range(40))

    docs = frame(
        spark,
        [
            (
                seed,
                generate_text(seed, 40) if seed % 10 else generate_topic_text(seed + 1),
            )
            for seed in range(1_000)
        ],
    )
    model = fit_importance(
        docs,
        frame(
            spark, [(doc_id, generate_topic_text(doc_id)) for doc_id in range(2_000)]
        ),
    )
    sampled_rows = collect_sorted_rows(
        apply_resample(docs, plan_resample(docs, model, percent=5)), "doc_id"
    )
    assert (
        len(sampled_rows) == 50
        and sum(doc_id % 10 == 0 for (doc_id,) in sampled_rows) >= 45
    )


def test_resampling_handles_edge_cases_and_preserves_all_columns(spark, odd):
    target = [(1, generate_text(1)), (None, None)]
    model = fit_importance(odd, frame(spark, target))
    assert_same_rows(
        collect_sorted_rows(plan_resample(odd, model, 70), *PLAN_COLUMNS),
        reference_resample(EDGE_CASE_DOCUMENTS, target, percent=70),
    )
    eligible_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_DOCUMENTS
        if len(words(row[1])) >= 20
    ]
    assert_same_rows(
        collect_sorted_rows(apply_resample(odd, plan_resample(odd, model, 100))),
        eligible_rows,
    )


def test_handles_empty_corpus_or_target(odd, empty):
    assert plan_resample(empty, fit_importance(empty, odd)).collect() == []
    empty_target_plan = plan_resample(odd, fit_importance(odd, empty))
    assert_same_rows(
        collect_sorted_rows(empty_target_plan, *PLAN_COLUMNS),
        reference_resample(EDGE_CASE_DOCUMENTS, []),
    )


@pytest.mark.samples
def test_query_matches_reference_implementation(spark):
    folder = sample_folder("sf0.01")
    docs, target = (
        pq.read_table(f"{folder}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    expected = reference_resample(
        list(zip(docs["doc_id"], docs["text"])), list(enumerate(target["text"]))
    )
    result = queries.benchmark_like_sample(spark, folder)
    assert result.dtypes == [(name, "bigint") for name in PLAN_COLUMNS]
    assert_same_rows(collect_sorted_rows(result), expected)
