"""Tests that loads are idempotent and resume after failures without data loss or duplicates."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from pagetide.functions.times import DateRange
from pagetide.jobs import load
from pagetide.operators.site_reports import SiteReports
from pagetide.operators.star_schema import union_facts
from pagetide.sources import csv_files, files, schemas
from pagetide.sources.dataset import Dataset
from pagetide.sources.partitioned import PartitionedTable, collect_distinct_days
from pagetide.sources.stages import list_committed_stages
from pagetide.sources.warehouse import Load, ParquetWarehouse, read_facts
from tests.support import (
    hit,
    collect_sorted_rows,
    snapshot,
    stored_files,
    table,
    write_tables,
)

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = DateRange(
    date(2024, 2, 5), date(2024, 2, 8)
).days


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@pytest.fixture(scope="module")
def inputs(spark, site, tmp_path_factory):
    """Return inputs for all four fact tables: hits on page Zebra from Monday and Ant from Tuesday, through Wednesday."""
    source_fields = {"session_source": "twitter", "session_medium": "referral"}
    days_by_page = {"Zebra": [0, 1, 2], "Ant": [1, 2]}
    hits, snapshots = [], []
    for page, days in days_by_page.items():
        page_fields = {
            "page_title": f"{page} - Example",
            "full_page_url": f"example.org/{page}",
        }
        hits += [
            hit(timedelta(day), session_id=f"s{i}", **page_fields, **source_fields)
            for day in days
            for i in range(5)
        ]
        snapshots.append(
            snapshot(f"http://example.org/{page}", f"<title>{page} - Example</title>")
        )
    tables = {
        "hits": hits,
        "page_snapshots": snapshots,
        "referral_sites": [("T", "twitter")],
    }
    input_dir = write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    return replace(
        Dataset(spark, input_dir).inputs, site=replace(site, min_page_views=5)
    )


@pytest.fixture(scope="module")
def first_load(spark, inputs, tmp_path_factory):
    warehouse = ParquetWarehouse(spark, str(tmp_path_factory.mktemp("first_load")))
    load.backfill(inputs, warehouse, MONDAY, MONDAY)
    return {"dim_pages": warehouse.pages(), **read_facts(warehouse)}


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    """Return a warehouse preloaded with Monday's data."""
    return ParquetWarehouse(spark, str(tmp_path / "warehouse")).import_tables(
        first_load
    )


def assert_holds_all_three_days(warehouse):
    assert collect_sorted_rows(warehouse.pages(), "page_id", "page_title") == [
        (1, "Zebra"),
        (2, "Ant"),
    ]
    expected = [
        (1, MONDAY, TUESDAY),
        *(
            (page_id, day, THURSDAY)
            for page_id in (1, 2)
            for day in (TUESDAY, WEDNESDAY)
        ),
    ]
    for name, df in read_facts(warehouse).items():
        assert (
            collect_sorted_rows(df, "page_id", "event_date", "date_added") == expected
        ), name
    assert warehouse.mark() == THURSDAY


def fail_after_first_day_of_last_fact(patch, warehouse):
    original_write = warehouse.write_fact

    def write_and_fail(name, df, days):
        if name != schemas.WATERMARK_FACT:
            return original_write(name, df, days)
        original_write(name, df.filter(col("event_date") == min(days)), [min(days)])
        raise InjectedFailure

    patch.setattr(warehouse, "write_fact", write_and_fail)


def read_published_state(spark, base_dir):
    """Return the watermark and each fact table's stored and exported dates, as seen by a new reader."""
    warehouse = ParquetWarehouse(spark, str(base_dir / "warehouse"))
    dataset = Dataset(spark, str(base_dir / "warehouse"))
    fact_sources = (
        read_facts(warehouse),
        dataset.facts,
        csv_files.read_bundle(spark, str(base_dir / "export")),
    )
    stored, queried, exported = (
        set(collect_sorted_rows(union_facts(facts), "fact", "event_date"))
        for facts in fact_sources
    )
    assert stored == queried
    return warehouse.mark(), stored, exported


def all_facts_on(*days):
    return set(product(schemas.FACTS, days))


OLD_LOAD = TUESDAY, all_facts_on(MONDAY), all_facts_on(MONDAY)
NEW_LOAD = (
    THURSDAY,
    all_facts_on(MONDAY, TUESDAY, WEDNESDAY),
    all_facts_on(TUESDAY, WEDNESDAY),
)


def make_failure_hook(failing_step):
    def before_write(step):
        if step == failing_step:
            raise InjectedFailure

    return before_write


def inject_failure(patch, target, name, should_fail):
    """Patch a function to raise InjectedFailure whenever its arguments satisfy `should_fail`."""
    original_func = getattr(target, name)

    def fail_or_call(*args):
        if should_fail(*args):
            raise InjectedFailure
        return original_func(*args)

    patch.setattr(target, name, fail_or_call)


def test_initial_load_requires_start_date(spark, inputs, tmp_path):
    empty_warehouse = ParquetWarehouse(spark, str(tmp_path))
    with pytest.raises(load.MissingStartError, match="backfill"):
        load.incremental_load(inputs, empty_warehouse, THURSDAY)
    with pytest.raises(load.MissingStartError, match="start date"):
        load.backfill(inputs, empty_warehouse, None, WEDNESDAY)


def test_incremental_load_starts_from_watermark_and_rerun_is_noop(
    spark, inputs, warehouse, tmp_path
):
    files_before = stored_files(tmp_path)
    export_dir = str(tmp_path / "export")
    assert load.incremental_load(inputs, warehouse, THURSDAY, export_dir) == DateRange(
        TUESDAY, WEDNESDAY
    )
    assert_holds_all_three_days(warehouse)
    files_after = stored_files(tmp_path)
    assert files_before.items() <= files_after.items()

    assert load.incremental_load(inputs, warehouse, THURSDAY, export_dir).days == []
    assert stored_files(tmp_path) == files_after
    loaded_df = union_facts(read_facts(warehouse, [TUESDAY, WEDNESDAY]))
    assert collect_sorted_rows(
        union_facts(csv_files.read_bundle(spark, export_dir))
    ) == collect_sorted_rows(loaded_df)


def test_failure_before_commit_leaves_previous_facts_and_export_visible(
    spark, inputs, warehouse, tmp_path, monkeypatch
):
    export_dir = str(tmp_path / "export")
    date_range = DateRange(TUESDAY, WEDNESDAY)
    csv_files.write_bundle(read_facts(warehouse), export_dir)
    facts = load.prepare_facts(SiteReports(inputs, date_range), warehouse, THURSDAY)
    monkeypatch.setattr(load, "prepare_facts", lambda *_: facts)
    for step in [*schemas.FACTS, *(f"export/{name}" for name in schemas.FACTS)]:
        with pytest.raises(InjectedFailure):
            warehouse.publish(
                Load(facts, date_range.days, export_dir, make_failure_hook(step))
            )
        assert read_published_state(spark, tmp_path) == OLD_LOAD, step
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, files, "touch", lambda _, path: "_commit_" in path)
        load.incremental_load(inputs, warehouse, THURSDAY, export_dir)
    assert read_published_state(spark, tmp_path) == OLD_LOAD

    load.incremental_load(inputs, warehouse, THURSDAY, export_dir)
    assert read_published_state(spark, tmp_path) == NEW_LOAD
    assert_holds_all_three_days(warehouse)


@pytest.mark.parametrize(
    "failing",
    [
        (files, "touch", lambda _, path: path.endswith("ready")),
        (
            csv_files,
            "write_csv",
            lambda _, path, *mode: path.endswith("export/traffic_social"),
        ),
        (
            PartitionedTable,
            "_write",
            lambda table, *_: table.path.endswith(schemas.WATERMARK_FACT),
        ),
    ],
    ids=["at once", "within the export", "in the last write"],
)
def test_failure_after_commit_leaves_new_load_visible(
    spark, inputs, warehouse, tmp_path, monkeypatch, failing
):
    export_dir = str(tmp_path / "export")
    csv_files.write_bundle(read_facts(warehouse), export_dir)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, *failing)
        load.incremental_load(inputs, warehouse, THURSDAY, export_dir)
    assert read_published_state(spark, tmp_path) == NEW_LOAD

    assert load.incremental_load(inputs, warehouse, THURSDAY, export_dir).days == []
    assert not any(
        list_committed_stages(spark, path)
        for path in [
            export_dir,
            *(warehouse_table.path for warehouse_table in warehouse.tables.values()),
        ]
    )
    assert read_published_state(spark, tmp_path) == NEW_LOAD
    assert_holds_all_three_days(warehouse)


def test_reader_retries_after_concurrent_load(
    spark, inputs, warehouse, tmp_path, monkeypatch
):
    reader = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    stale_dfs = [warehouse.fact("traffic_social")]

    def read_fact_with_concurrent_load(name, days):
        if name == "traffic_social" and stale_dfs:
            load.incremental_load(inputs, warehouse, THURSDAY)
            return stale_dfs.pop()
        return warehouse.fact(name, days)

    monkeypatch.setattr(reader, "fact", read_fact_with_concurrent_load)
    assert (
        set(collect_sorted_rows(union_facts(read_facts(reader)), "fact", "event_date"))
        == NEW_LOAD[1]
    )


def test_incremental_load_recovers_from_backfill_failure_during_last_write(
    inputs, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_after_first_day_of_last_fact(patch, warehouse)
        load.backfill(inputs, warehouse, TUESDAY, WEDNESDAY)
    assert warehouse.mark() == TUESDAY

    load.incremental_load(inputs, warehouse, THURSDAY)
    assert_holds_all_three_days(warehouse)


def test_resumed_gap_fill_matches_uninterrupted_run(
    spark, inputs, tmp_path, monkeypatch
):
    existing_rows = [
        (7, day, "Direct", "Sessions", 1, 1, 1, 1, THURSDAY)
        for day in (MONDAY - timedelta(1), THURSDAY)
    ]
    warehouse = ParquetWarehouse(
        spark,
        str(tmp_path),
        {"traffic_all": table(spark, "traffic_all", existing_rows)},
    )
    # A page only reaches this threshold when its views are summed over all three days of the gap.
    archive_inputs = replace(inputs, site=replace(inputs.site, min_page_views=15))
    original_write = PartitionedTable._write

    def write_first_day_and_fail(self, df, mode):
        if not self.path.endswith(schemas.WATERMARK_FACT):
            return original_write(self, df, mode)
        original_write(self, df.filter(col("event_date") == MONDAY), mode)
        raise InjectedFailure

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(PartitionedTable, "_write", write_first_day_and_fail)
        load.fill_gaps(archive_inputs, warehouse)
    load.fill_gaps(archive_inputs, warehouse)
    filled_df = union_facts(Dataset(spark, str(tmp_path)).facts)
    assert collect_sorted_rows(filled_df, "fact", "event_date") == sorted(
        all_facts_on(MONDAY, TUESDAY, WEDNESDAY)
    )
    assert not list_committed_stages(
        spark, warehouse.tables[schemas.WATERMARK_FACT].path
    )


def test_resumed_backfill_writes_only_missing_partitions(
    inputs, warehouse, monkeypatch, tmp_path
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_after_first_day_of_last_fact(patch, warehouse)
        load.backfill(inputs, warehouse, TUESDAY, WEDNESDAY)
    completed_files = {
        path: mtime
        for path, mtime in stored_files(tmp_path).items()
        if str(WEDNESDAY) not in str(path)
    }

    load.backfill(inputs, warehouse, TUESDAY, WEDNESDAY)
    assert_holds_all_three_days(warehouse)
    assert completed_files.items() <= stored_files(tmp_path).items()


def test_batched_backfill_applies_view_threshold_to_full_date_range(
    spark, inputs, tmp_path
):
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    high_threshold_site = replace(inputs.site, min_page_views=15)
    load.backfill(
        replace(inputs, site=high_threshold_site),
        warehouse,
        MONDAY,
        WEDNESDAY,
        days_per_part=2,
    )
    assert collect_sorted_rows(warehouse.pages(), "page_id", "page_title") == [
        (1, "Zebra")
    ]
    for df in read_facts(warehouse).values():
        assert collect_sorted_rows(df, "event_date") == [
            (MONDAY,),
            (TUESDAY,),
            (WEDNESDAY,),
        ]


def test_backfill_never_advances_watermark_past_unloaded_days(
    inputs, warehouse, monkeypatch
):
    with pytest.raises(load.SkippedDaysError, match=str(TUESDAY)):
        load.backfill(inputs, warehouse, WEDNESDAY, WEDNESDAY)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        fail_after_first_day_of_last_fact(patch, warehouse)
        load.backfill(inputs, warehouse, TUESDAY, WEDNESDAY, days_per_part=1)
    assert warehouse.mark() == TUESDAY


def test_gaps_are_filled_independently_preserving_existing_rows_and_watermark(
    spark, inputs, tmp_path
):
    loaded_days = [MONDAY - timedelta(3), MONDAY - timedelta(1), TUESDAY, THURSDAY]
    existing_tables = {
        "dim_pages": [(7, "Zebra")],
        "traffic_all": [
            (7, day, "Direct", "Sessions", 1, 1, 1, 1, THURSDAY) for day in loaded_days
        ],
        "traffic_social": [(7, WEDNESDAY, "kept", 1, 1, THURSDAY)],
    }
    warehouse = ParquetWarehouse(
        spark,
        str(tmp_path),
        {name: table(spark, name, rows) for name, rows in existing_tables.items()},
    )
    load.fill_gaps(
        replace(inputs, site=replace(inputs.site, min_page_views=6)), warehouse
    )
    assert collect_distinct_days(warehouse.fact("traffic_all")) == set(loaded_days)

    for _ in range(2):
        load.fill_gaps(inputs, warehouse)
        assert collect_sorted_rows(warehouse.pages(), "page_id", "page_title") == [
            (7, "Zebra"),
            (8, "Ant"),
        ]
        assert warehouse.mark() == THURSDAY
        page_days = {
            name: collect_sorted_rows(df, "page_id", "event_date")
            for name, df in read_facts(warehouse).items()
        }
        filled_page_days = [(7, MONDAY), (7, WEDNESDAY), (8, WEDNESDAY)]
        assert (
            page_days["traffic_geography"]
            == page_days["referrals_media"]
            == filled_page_days
        )
        assert page_days["traffic_all"] == sorted(
            filled_page_days + [(7, day) for day in loaded_days]
        )
        assert collect_sorted_rows(
            warehouse.fact("traffic_social"), "event_date", "source"
        ) == [
            (MONDAY, "twitter"),
            (WEDNESDAY, "kept"),
        ]


def test_trial_load_writes_only_new_partitions(spark, inputs, first_load, tmp_path):
    trial_warehouse = ParquetWarehouse(spark, str(tmp_path), first_load)
    load.incremental_load(inputs, trial_warehouse, THURSDAY)
    assert_holds_all_three_days(trial_warehouse)
    assert not any(str(MONDAY) in str(path) for path in stored_files(tmp_path))


def test_watermark_considers_older_partitions(spark, warehouse):
    restated_row = (
        1,
        MONDAY - timedelta(9),
        "Direct",
        "Sessions",
        1,
        1,
        1,
        1,
        THURSDAY,
    )
    warehouse.write_fact("traffic_all", table(spark, "traffic_all", [restated_row]), [])
    assert warehouse.mark() == THURSDAY


def test_write_fact_clears_target_partitions_with_no_new_rows(spark, warehouse):
    warehouse.write_fact(
        "traffic_social",
        table(spark, "traffic_social", [(1, TUESDAY)]),
        [MONDAY, TUESDAY],
    )
    assert collect_distinct_days(warehouse.fact("traffic_social")) == {TUESDAY}
