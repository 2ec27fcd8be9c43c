"""Long-running streams compact their small files and deduplicate retries, however late they arrive."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, explode, lit

from pagetide.sources import partitioned
from pagetide.sources.dataset import Dataset
from pagetide.sources.partitioned import PartitionedTable, SubdividedTable
from pagetide.sources.schemas import DATE, LONG, schema
from pagetide.streaming.corrected_hits import CorrectedHits
from pagetide.streaming.replay import replay
from pagetide.streaming.totals import ChannelTraffic, PageMetrics
from tests.support import (
    MONDAY_NOON,
    hit,
    collect_sorted_rows,
    sample_folder,
    stored_files,
    table,
)

COLUMNS = schema(number=LONG, day=DATE)
MONDAY = date(2024, 2, 5)
TUESDAY = date(2024, 2, 6)
DAY = timedelta(days=1)


@pytest.fixture(autouse=True)
def two_pieces_at_most(monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_SMALL_PIECES", 2)


@pytest.fixture
def log(spark, site, tmp_path):
    return CorrectedHits(spark, str(tmp_path), site).log("numbers", COLUMNS)


def make_numbered_rows(spark, number, *days):
    return spark.range(number, number + 1).select(
        col("id").alias("number"),
        explode(array(*(lit(day).cast(DATE) for day in days))).alias("day"),
    )


def batch_folders(partition_dir):
    return sorted(path.name for path in partition_dir.glob("batch_id=*"))


def test_compacts_earlier_batches_and_keeps_latest_replayable(spark, log, tmp_path):
    log.add(make_numbered_rows(spark, 0, MONDAY, TUESDAY, None), 0)
    tuesday_files = stored_files(tmp_path / f"numbers/day={TUESDAY}")
    for batch_id in (1, 2):
        log.add(make_numbered_rows(spark, batch_id, MONDAY, None), batch_id)
    log.add(make_numbered_rows(spark, 20, MONDAY, None), 2)
    log.add(make_numbered_rows(spark, 3, MONDAY).filter("number < 0"), 3)

    assert batch_folders(tmp_path / f"numbers/day={MONDAY}") == [
        "batch_id=1",
        "batch_id=2",
    ]
    assert stored_files(tmp_path / f"numbers/day={TUESDAY}") == tuesday_files
    assert collect_sorted_rows(log.before(2, [MONDAY]), "number") == [(0,), (1,)]
    assert collect_sorted_rows(log.read().filter("day IS NULL"), "number") == [
        (0,),
        (1,),
        (20,),
    ]
    assert spark.read.parquet(log.table.path).count() == 7


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, log, monkeypatch
):
    original_write = SubdividedTable._write

    def fail_after_partial_write(self, df, mode):
        original_write(self, df.filter("number = 1"), mode)
        raise OSError("made-up failure")

    for batch_id in (0, 1):
        log.add(make_numbered_rows(spark, batch_id, MONDAY), batch_id)
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(SubdividedTable, "_write", fail_after_partial_write)
        log.add(make_numbered_rows(spark, 2, MONDAY), 2)
    assert collect_sorted_rows(log.before(2), "number") == [(0,), (1,)]

    log.add(log.before(2).withColumn("number", col("number") + 10), 2)
    assert collect_sorted_rows(spark.read.parquet(log.table.path), "number") == [
        (0,),
        (1,),
        (10,),
        (11,),
    ]


@pytest.mark.parametrize(
    ("small_bytes", "files_left"), [(partitioned.SMALL_PIECE_BYTES, 1), (100, 3)]
)
def test_compacts_only_small_appended_files(
    spark, tmp_path, monkeypatch, small_bytes, files_left
):
    monkeypatch.setattr(partitioned, "SMALL_PIECE_BYTES", small_bytes)
    numbers_table = PartitionedTable(spark, str(tmp_path), COLUMNS, "day")
    for number in range(3):
        numbers_table.append(make_numbered_rows(spark, number, MONDAY))
    numbers_table.compact([MONDAY, TUESDAY])
    assert collect_sorted_rows(numbers_table.read(), "number") == [(0,), (1,), (2,)]
    assert len(list(tmp_path.rglob("*.parquet"))) == files_left


def test_deduplicates_hits_and_users_after_compaction(spark, site, tmp_path):
    job = PageMetrics(spark, str(tmp_path), site)
    duplicate_hit = hit(user_id=0)
    batches = [
        table(spark, "hits", [duplicate_hit, hit(user_id=i % 3)]) for i in range(4)
    ]
    for batch_id in (0, 1, 2, 2, 3):
        job.process(batches[batch_id], batch_id)
    assert collect_sorted_rows(job.result(), "page_views", "total_users") == [(5, 3)]
    assert batch_folders(tmp_path / f"seen_hits/hour_date={MONDAY}") == [
        "batch_id=2",
        "batch_id=3",
    ]


def test_retries_are_neither_counted_nor_quarantined(spark, site, tmp_path):
    job = ChannelTraffic(spark, str(tmp_path), site)
    original = hit()
    retries = [
        original | {"received_ts": MONDAY_NOON + days * DAY, "user_id": None}
        for days in (2, 0.5, 400)
    ]
    job.process(table(spark, "hits", [retries[0], original]), 0)
    job.process(table(spark, "hits", retries[1:]), 1)
    assert collect_sorted_rows(job.result(), "hour_start", "hit_count") == [
        (MONDAY_NOON, 1)
    ]
    assert job.set_aside().isEmpty()


@pytest.mark.samples
def test_deduplicates_sample_hits_keeping_first_arrival(spark, tmp_path):
    dataset = Dataset(spark, sample_folder("sf0.01"))
    stored_df = replay(
        CorrectedHits(spark, str(tmp_path), dataset.site),
        dataset.deliveries,
        deliveries=2,
    )
    first_arrivals = dict(
        sorted(
            collect_sorted_rows(dataset.deliveries, "event_id", "received_ts"),
            reverse=True,
        )
    )
    assert collect_sorted_rows(stored_df, "event_id", "received_ts") == sorted(
        first_arrivals.items()
    )
