"""Tests that all deliveries of a hit merge into one stored row, regardless of order, batching or duplicates."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest

from pagetide.functions.times import DateRange
from pagetide.jobs.retried_hits import MergedHitStore
from pagetide.operators.retries import merge_deliveries
from pagetide.sources import scratch
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.schemas import HITS
from pagetide.streaming.job import read_hit_stream
from pagetide.streaming.retried_hits import RetriedHits
from tests.support import (
    MONDAY_NOON,
    assert_same_rows,
    hit,
    collect_sorted_rows,
    stored_files,
    table,
)

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)


def make_retry(original, delivery_id, delay=DAY, **fields):
    return {
        **original,
        "delivery_id": delivery_id,
        "received_ts": original["received_ts"] + delay,
        **fields,
    }


def reference_merge(deliveries):
    def sort_key(row):
        return (
            row["event_id"],
            row["received_ts"],
            "delivery_id" in row,
            row.get("delivery_id", 0),
        )

    for _, group in groupby(
        sorted(deliveries, key=sort_key), lambda row: row["event_id"]
    ):
        rows = list(group)
        merged = [
            next((row[name] for row in rows if row[name] is not None), None)
            for name in HITS.names
        ]
        yield *merged, rows[-1]["received_ts"], merged != [
            rows[0][name] for name in HITS.names
        ]


@pytest.fixture
def store(spark, tmp_path):
    return MergedHitStore(spark, str(tmp_path))


def merge(store, *deliveries):
    store.merge(table(store.spark, "hit_retries", deliveries))


def test_out_of_order_and_overlapping_batches_match_reference_merge(store):
    rng = Random(3)

    def make_nullable_fields():
        return {
            "event_date": rng.choice([None, None, MONDAY, TUESDAY]),
            "user_id": rng.choice([None, None, 1, 2]),
            "city": rng.choice([None, None, "", "(not set)", " Port"]),
        }

    originals = [
        hit(event_id=rng.randrange(-(2**63), 2**63), **make_nullable_fields())
        for _ in range(150)
    ]
    retried_hits = rng.choices(originals, [50] + [1] * 149, k=700)
    retries = [
        make_retry(original, -i, rng.randrange(4) * DAY, **make_nullable_fields())
        for i, original in enumerate(retried_hits)
    ]
    deliveries = originals[:120] + originals[:10] + retries
    rng.shuffle(deliveries)
    for batch in (
        deliveries[:300],
        deliveries[250:600],
        deliveries[600:] + deliveries[:50],
    ):
        merge(store, *batch)
    assert_same_rows(collect_sorted_rows(store.read()), reference_merge(deliveries))


def test_retry_reads_and_rewrites_only_its_partition_and_replay_is_noop(
    store, tmp_path, monkeypatch
):
    old_hit = hit(-400 * DAY, event_id=7, user_id=None)
    current_hit = hit(event_id=10**9)
    merge(store, old_hit, current_hit)
    files_before = stored_files(tmp_path)
    partitions_read = set()
    original_read = PartitionedTable.read

    def read_spy(self, partitions=None):
        partitions_read.update(partitions if self.column == "event_date" else [])
        return original_read(self, partitions)

    batch = make_retry(old_hit, 1, 400 * DAY, user_id=5, event_date=None), hit(
        event_id=2 * 10**9
    )
    with monkeypatch.context() as patch:
        patch.setattr(PartitionedTable, "read", read_spy)
        merge(store, *batch)
    files_after = stored_files(tmp_path)
    assert partitions_read == {old_hit["event_date"]}
    assert {
        path.parent.name
        for path in files_before.keys() - files_after.keys()
        if "hits" in path.parts
    } == {f"event_date={old_hit['event_date']}"}
    restored_df = store.read(DateRange(old_hit["event_date"], old_hit["event_date"]))
    assert collect_sorted_rows(restored_df, "user_id", "received_ts", "restored") == [
        (5, old_hit["received_ts"], True)
    ]

    merge(store, *batch)
    assert stored_files(tmp_path) == files_after


def test_few_retries_do_not_rewrite_large_partitions_until_compaction(
    spark, store, tmp_path
):
    originals = [hit(i % 2 * DAY, user_id=None) for i in range(60)]
    retries = [
        make_retry(originals[0], 1, user_id=5),
        make_retry(originals[1], 2, user_id=6, event_date=None),
    ]
    merge(store, *originals)
    base_files = stored_files(tmp_path / "hits")
    merge(store, *retries)
    files_after_retries = stored_files(tmp_path)
    merge(store, *retries)
    assert (
        stored_files(tmp_path / "hits") == base_files
        and stored_files(tmp_path) == files_after_retries
    )

    store.settle(before=TUESDAY)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "hits")).dropna(subset="user_id"), "user_id"
    ) == [(5,)]
    assert_same_rows(
        collect_sorted_rows(store.read()), reference_merge(originals + retries)
    )


@pytest.mark.parametrize("lost_write", ["overwrite", "append"])
def test_hit_with_backfilled_date_is_stored_once_after_crash(
    store, monkeypatch, lost_write
):
    undated_hit = hit(event_date=None)
    original_write = PartitionedTable._write
    batch = make_retry(undated_hit, 1, event_date=MONDAY), hit(DAY)

    def write_or_fail(self, df, mode):
        if self.column == "event_date" and mode == lost_write:
            raise OSError("made-up failure")
        original_write(self, df, mode)

    merge(store, undated_hit)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(PartitionedTable, "_write", write_or_fail)
        merge(store, *batch)
    assert collect_sorted_rows(store.read(), "event_date") == [(MONDAY,)]
    merge(store, *batch)
    assert_same_rows(
        collect_sorted_rows(store.read()), reference_merge([undated_hit, *batch])
    )


def test_skewed_id_is_aggregated_before_shuffle_and_unique_hits_are_not_shuffled(
    spark, capsys
):
    skewed_hit = hit(session_id=None)
    deliveries = [
        skewed_hit,
        hit(),
        *(make_retry(skewed_hit, i, session_id=f"s{i}") for i in range(2_000)),
    ]
    merged_df = merge_deliveries(scratch.save(table(spark, "hit_retries", deliveries)))
    merged_df.explain()
    nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "- Exchange" in line or "Aggregate" in line
    ]
    assert [("Exchange" in node, "partial_min" in node) for node in nodes] == [
        (0, 0),
        (1, 0),
        (0, 1),
    ]
    assert collect_sorted_rows(merged_df, "session_id") == [("s0",), ("s1",)]


def test_stream_reads_hit_and_retry_files_and_cleans_up_scratch_tables(
    spark, site, tmp_path
):
    job = RetriedHits(spark, str(tmp_path), site)
    input_dir = str(tmp_path / "inbox")
    original = hit(user_id=None, city="")
    table(spark, "hits", [original]).write.parquet(input_dir, "append")
    table(
        spark,
        "hit_retries",
        [make_retry(original, 1, timedelta(), user_id=3, city="Port")],
    ).write.parquet(input_dir, "append")
    scratch_files_before = stored_files(scratch.shared_folder(spark))
    job.catch_up(read_hit_stream(spark, input_dir, columns=job.INPUT))
    assert collect_sorted_rows(job.result(), "user_id", "city", "last_received_ts") == [
        (3, "", MONDAY_NOON + SECOND)
    ]
    assert stored_files(scratch.shared_folder(spark)) == scratch_files_before
