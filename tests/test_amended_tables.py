"""Small updates write only the changed rows, and reads return the same results before and after compaction."""

from datetime import date
from itertools import count
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from pagetide.sources import partitioned
from pagetide.sources.amended import AmendedTable
from pagetide.sources.partitioned import PartitionedTable
from pagetide.sources.schemas import DATE, LONG, schema
from tests.support import assert_same_rows, collect_sorted_rows, stored_files

COLUMNS = schema(key=LONG, day=DATE, value=LONG)
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 2, day) for day in (5, 6, 7))
DAYS = [MONDAY, TUESDAY, None]


class MirroredTable:
    """A table with 40 rows per partition in `DAYS`, plus a reference dict that receives the same updates."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.rows = {key: (key, DAYS[key % 3], 0) for key in range(120)}
        base_table = PartitionedTable(spark, str(folder / "settled"), COLUMNS, "day")
        self.table = AmendedTable(base_table, str(folder / "amendments"), "key")
        self.table.insert(self.frame(self.rows.values()), DAYS)

    def frame(self, rows):
        records = [dict(zip(COLUMNS.names, row)) for row in rows]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(COLUMNS)), COLUMNS
        )

    def amend(self, *updates):
        current_df = self.frame(self.rows.values())
        self.rows |= {row[0]: row for row in updates}
        self.table.amend(current_df, self.frame(updates))

    def check(self, days=None):
        expected = [row for row in self.rows.values() if days is None or row[1] in days]
        assert_same_rows(collect_sorted_rows(self.table.read(days)), expected)


@pytest.fixture
def mirrored(spark, tmp_path):
    return MirroredTable(spark, tmp_path)


def test_partition_is_not_compacted_until_one_eighth_of_rows_change(mirrored, tmp_path):
    files_before = stored_files(tmp_path / "settled")
    mirrored.amend(*((key, MONDAY, 1) for key in (0, 3, 6, 9)), (1, TUESDAY, None))
    assert stored_files(
        tmp_path / "settled"
    ) == files_before and mirrored.table.pending() == {MONDAY: 4, TUESDAY: 1}
    mirrored.check()

    mirrored.amend((0, MONDAY, 2))
    assert {
        path.parent.name for path in files_before.keys() - stored_files(tmp_path).keys()
    } == {f"day={MONDAY}"}
    assert mirrored.table.pending() == {TUESDAY: 1}
    mirrored.check()


def test_random_updates_and_partition_moves_match_reference(mirrored, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_SMALL_PIECES", 1)
    rng = Random(5)
    for step in range(1, 7):
        keys, days = rng.sample(range(6), 3), [*DAYS, WEDNESDAY]
        mirrored.amend(
            *(
                (key, rng.choice(days) if step % 2 else mirrored.rows[key][1], step)
                for key in keys
            )
        )
        mirrored.check(rng.sample(days, 2))
    expected = [mirrored.rows[key] for key in range(8)]
    assert (
        collect_sorted_rows(mirrored.table.look_up(mirrored.frame(expected), days))
        == expected
    )
    mirrored.check()


def test_row_can_move_back_to_uncompacted_partition(mirrored):
    mirrored.amend((0, None, 1))
    mirrored.table.settle([None])
    mirrored.amend((0, MONDAY, 2))
    mirrored.check()


@pytest.mark.parametrize(
    "lost_change", range(3), ids=["move", "settled rows", "amendments"]
)
def test_crash_during_partition_move_or_compaction_does_not_lose_or_duplicate_rows(
    mirrored, monkeypatch, lost_change
):
    call_counter = count()
    original_swap_in = PartitionedTable._swap_in

    def swap_in_or_fail(*args):
        if next(call_counter) == lost_change:
            raise OSError("made-up failure")
        original_swap_in(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(PartitionedTable, "_swap_in", swap_in_or_fail)
        mirrored.amend((2, MONDAY, 1), (1, TUESDAY, 1))
        mirrored.table.settle()
    mirrored.check()
    mirrored.amend((2, MONDAY, 2))
    mirrored.table.settle()
    mirrored.check()
    assert mirrored.table.pending() == {}


def test_only_amended_partitions_are_joined_and_compacted_files_are_complete(
    spark, mirrored, tmp_path, capsys
):
    def plan_has_join(days):
        mirrored.table.read(days).explain()
        return "Join" in capsys.readouterr().out

    mirrored.amend((0, MONDAY, 1))
    assert plan_has_join([MONDAY]) and not plan_has_join([TUESDAY, None])
    mirrored.table.settle()
    assert not plan_has_join(None)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "settled")), *COLUMNS.names
    ) == list(mirrored.rows.values())
