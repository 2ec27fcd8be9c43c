"""Test that shard assignments match recursively splitting on the hash prefix, one bit at a time."""

from random import Random

import pytest
from pyspark.sql.functions import xxhash64

from pagetide.llm import queries
from pagetide.llm.sharding import SHARD_BYTES, assign_shards, write_shards
from tests.llm.support import EDGE_CASE_DOCUMENTS, frame, uses_python_udf
from tests.support import assert_same_rows, collect_sorted_rows

LIMIT = 1_000


def reference_prefix_split(records, prefix=""):
    total_bytes = sum(size for _, _, size in records)
    if total_bytes <= LIMIT or len({hash_bits for _, hash_bits, _ in records}) == 1:
        return [
            (
                doc_id,
                size,
                f"b{prefix}",
                len(prefix),
                len(records),
                total_bytes,
                total_bytes > LIMIT,
            )
            for doc_id, _, size in records
        ]
    splits = {
        bit: [record for record in records if record[1][len(prefix)] == bit]
        for bit in "01"
    }
    return [
        row
        for bit, split in splits.items()
        for row in reference_prefix_split(split, prefix + bit)
    ]


def test_splits_only_buckets_over_size_limit(spark):
    rng = Random(1)
    sizes = [
        LIMIT,
        LIMIT + 1,
        0,
        *(rng.choice([5, 40, 40, 90, 700]) for _ in range(300)),
    ]
    docs = frame(spark, [(doc_id, "x" * size) for doc_id, size in enumerate(sizes)])
    hashes = dict(docs.select("doc_id", xxhash64("doc_id")).collect())
    records = [
        (doc_id, f"{hashes[doc_id] % 2**64:064b}", size)
        for doc_id, size in enumerate(sizes)
    ]

    assignments = assign_shards(docs, LIMIT)
    assert_same_rows(collect_sorted_rows(assignments), reference_prefix_split(records))
    assert not uses_python_udf(assignments)


def test_edge_case_rows_are_sharded_and_round_trip_through_parquet(
    spark, odd, tmp_path
):
    assignments = assign_shards(odd, 2 * LIMIT).collect()
    sizes = [
        (doc_id, len((text or "").encode())) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows([(row.doc_id, row.bytes) for row in assignments], sizes)
    # The three rows with id 1 each fit within the limit, but share a hash and cannot be split across shards.
    assert {row.doc_id for row in assignments if row.oversized} == {-6, 1, 2**63 - 1}

    write_shards(odd, str(tmp_path / "shards"), 2 * LIMIT)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert len(list(tmp_path.rglob("*.parquet"))) == len(
        {row.shard for row in assignments}
    )
    assert_same_rows(
        collect_sorted_rows(written_df, "doc_id", "shard"),
        [(row.doc_id, row.shard) for row in assignments],
    )
    assert collect_sorted_rows(written_df.drop("shard")) == collect_sorted_rows(odd)


def test_resharding_renames_existing_shard_columns(spark, tmp_path):
    docs = frame(spark, [(doc_id, "x" * 300) for doc_id in range(8)])
    for iteration in range(3):
        write_shards(docs, str(tmp_path / str(iteration)), 10 * LIMIT)
        docs = spark.read.parquet(str(tmp_path / str(iteration)))
    assert (
        docs.columns[3:] == ["former_shard", "former_shard_2", "shard"]
        and docs.count() == 8
    )


def test_query_splits_corpus_exceeding_shard_size(spark, tmp_path):
    docs = spark.range(100).selectExpr("id AS doc_id", "repeat('x', 1000000) AS text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sizes = dict(
        collect_sorted_rows(
            queries.document_shards(spark, str(tmp_path)), "shard", "shard_bytes"
        )
    )
    assert (
        sizes.keys() == {"b0", "b1"}
        and sum(sizes.values()) == 10**8
        and max(sizes.values()) <= SHARD_BYTES
    )


def test_handles_empty_input_and_rejects_zero_max_bytes(empty):
    assert assign_shards(empty).collect() == []
    with pytest.raises(ValueError, match="max_bytes"):
        assign_shards(empty, 0)
