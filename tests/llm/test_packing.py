"""Test that length buckets minimize padding and batches cover every token within the token budget."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.llm.documents import word_count
from pagetide.llm.packing import find_optimal_boundaries, pack_batches
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, split_words
from tests.support import assert_same_rows


def padded_tokens(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


def min_padded_tokens(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    return min(
        padded_tokens(histogram, [*boundaries, max_length]) for boundaries in candidates
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.integers(1, 60), st.integers(1, 10**12), min_size=1, max_size=11
    ),
    st.integers(1, 6),
)
def test_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    assert len(boundaries) <= num_buckets
    assert padded_tokens(histogram, boundaries) == min_padded_tokens(
        histogram, num_buckets
    )


def assert_packed(rows, doc_lengths, max_length, batch_tokens):
    expected_sequences = [
        (doc_id, start, min(max_length, num_tokens + 1 - start))
        for doc_id, num_tokens in doc_lengths
        for start in range(0, num_tokens + 1, max_length)
    ]
    assert_same_rows(
        [(row.doc_id, row.start, row.length) for row in rows], expected_sequences
    )
    assert all(row.length <= row.padded_length for row in rows)
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.bucket, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    assert all(
        len(slots) * padded_length <= batch_tokens
        for (_, _, padded_length), slots in batches.items()
    )
    partial_batch_buckets = [
        bucket
        for (_, bucket, padded_length), slots in batches.items()
        if (len(slots) + 1) * padded_length <= batch_tokens
    ]
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_batches_are_full_and_optimally_padded_with_skewed_lengths(spark):
    rng = Random(2)
    doc_lengths = [
        (doc_id, rng.choice([7, rng.randint(0, 45)])) for doc_id in range(900)
    ]
    docs = frame(spark, [(doc_id, "x" * length) for doc_id, length in doc_lengths])
    rows = pack_batches(
        docs, F.length("text"), max_length=20, buckets=4, batch_tokens=100
    ).collect()
    assert_packed(rows, doc_lengths, 20, 100)
    assert sum(row.padded_length for row in rows) == min_padded_tokens(
        Counter(row.length for row in rows), 4
    )
    repacked_df = pack_batches(
        docs.repartition(3),
        F.length("text"),
        max_length=20,
        buckets=4,
        batch_tokens=100,
    )
    assert sorted(repacked_df.collect()) == sorted(rows)


def test_handles_edge_cases_and_empty_input(odd, empty):
    doc_lengths = [
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_packed(pack_batches(odd, word_count()).collect(), doc_lengths, 8192, 131_072)
    assert pack_batches(empty, word_count()).collect() == []
