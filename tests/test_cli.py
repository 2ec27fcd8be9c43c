"""End-to-end CLI tests, from raw hits to an exported load, using custom site settings."""

import shlex
from datetime import date, timedelta

import pytest

from pagetide import cli
from pagetide.settings import SETTINGS_KEY
from pagetide.sources.csv_files import read_bundle
from pagetide.sources.dataset import Dataset
from tests.support import hit, collect_sorted_rows, snapshot, views, write_tables

SETTINGS = """
[[sites]]
host = "shop.test"
title_suffix = " | Shop"
download_goal = "brochure"
min_page_views = 1
"""


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Yield a CLI runner that uses the test SparkSession and expands `@` to the test's temporary directory."""

    def configure_test_session(options):
        spark.conf.set(SETTINGS_KEY, options[SETTINGS_KEY])
        return spark

    page = {"page_title": "Boots | Shop", "full_page_url": "shop.test/boots"}
    hits = [
        hit(**page),
        hit(timedelta(1), **page),
        hit(timedelta(1), event_name="brochure", **page),
    ]
    snapshots = [snapshot("http://shop.test/boots", "<title>Boots | Shop</title>")]
    old_traffic = [
        (page_id, date(2024, 1, 1), "Direct", "Sessions", 1, 1, 1, 1, date(2024, 1, 2))
        for page_id in (1, 2)
    ]
    write_tables(
        tmp_path / "data",
        hits=hits * 2,
        page_snapshots=snapshots,
        campaign_pages=[("Winter", "http://shop.test/boots")],
        dim_pages=[
            (page_id, "Boots", "http://shop.test/boots", "Report", 1)
            for page_id in (1, 2)
        ],
        traffic_all=old_traffic * 2,
    )
    (tmp_path / "sites.toml").write_text(SETTINGS)
    monkeypatch.setattr(cli, "build_session", configure_test_session)
    yield lambda command: cli.main(
        shlex.split(f"--settings @/sites.toml {command}".replace("@", str(tmp_path)))
    )
    spark.conf.unset(SETTINGS_KEY)


def test_pipeline_lands_loads_and_exports_raw_hits(spark, run, tmp_path):
    run("land --data @/data --output @/landed")
    with pytest.raises(SystemExit, match="no mark"):
        run("load --data @/data --warehouse @/warehouse")
    run(
        "backfill --data @/data --landed @/landed --warehouse @/warehouse --start 2024-02-01 --end 2024-02-05"
    )
    run(
        "load --data @/data --landed @/landed --warehouse @/warehouse --run-date 2024-02-07"
    )
    run("export --warehouse @/warehouse --output @/export")

    exported_df = read_bundle(spark, str(tmp_path / "export"))["traffic_all"]
    expected = [
        (date(2024, 2, 6), measure, 1, 1) for measure in ("Downloads", "Sessions")
    ]
    assert (
        collect_sorted_rows(
            exported_df, "event_date", "measure_type", "measure_count", "page_views"
        )
        == expected
    )


def test_maintenance_commands_deduplicate_and_refresh_imported_warehouse(
    spark, run, tmp_path
):
    for command in (
        "adopt --data @/data",
        "repair",
        "merge-pages",
        "refresh --data @/data",
    ):
        run(f"{command} --warehouse @/warehouse")
    warehouse = Dataset(spark, str(tmp_path / "warehouse"))
    assert collect_sorted_rows(warehouse.pages, "page_id", "page_type") == [(1, "")]
    assert collect_sorted_rows(warehouse.table("traffic_all"), "page_id") == [(1,)]


def test_merged_hits_are_loaded_published_and_queried_in_sql(spark, run, tmp_path):
    run("merge-retries --data @/data --output @/merged")
    run(
        "backfill --data @/data --landed @/merged --warehouse @/warehouse --start 2024-02-05 --end 2024-02-05"
    )
    run("publish --warehouse @/warehouse --output @/tables --buckets 2")
    from_clause = "pagetide.traffic_all JOIN pagetide.dim_pages USING (page_id)"
    titles_query = "SELECT stripped_title(page_title) FROM hits"
    run(
        f"sql 'SELECT * FROM {from_clause} WHERE page_title IN ({titles_query})' --data @/data --tables @/tables --save @/result"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "page_title", "page_views"
    ) == [("Boots", 1)]


def test_load_includes_values_restored_by_unsettled_retries(spark, run, tmp_path):
    anonymous_hits = views(
        20, user_id=None, page_title="Boots | Shop", full_page_url="shop.test/boots"
    )
    write_tables(tmp_path / "first", hits=anonymous_hits)
    write_tables(
        tmp_path / "again",
        hit_retries=[{**anonymous_hits[0], "delivery_id": 1, "user_id": 7}],
    )
    for feed in ("first", "again"):
        run(f"merge-retries --data @/{feed} --output @/merged")
    run(
        "backfill --data @/data --landed @/merged --warehouse @/warehouse --start 2024-02-05 --end 2024-02-05"
    )
    assert collect_sorted_rows(
        Dataset(spark, str(tmp_path / "warehouse")).table("traffic_all"), "total_users"
    ) == [(1,)]

    run("settle-retries --store @/merged --before 2024-02-06")
    assert (
        spark.read.parquet(str(tmp_path / "merged" / "hits"))
        .filter("user_id = 7")
        .count()
        == 1
    )


def test_users_are_counted_from_summaries_and_erased_after_retention_period(
    spark, run, tmp_path
):
    run("summarise-users --data @/data --output @/users")
    run(
        "reach --data @/data --store @/users --range 2024-02-01 2024-02-29 --save @/reach"
    )
    reach_df = spark.read.parquet(str(tmp_path / "reach"))
    assert collect_sorted_rows(reach_df, "campaign", "total_users", "summed_users") == [
        ("Winter", 1, 2),
        (None, 1, 2),
    ]

    run("land --data @/data --output @/landed")
    run("expire-users --store @/landed --run-date 2024-03-01 --retention-days 7")
    assert (
        collect_sorted_rows(Dataset(spark, str(tmp_path / "landed")).hits, "user_id")
        == [(None,)] * 3
    )


def test_campaign_reports_include_campaign_name(spark, run, tmp_path):
    run("campaigns --data @/data --output @/campaigns")
    report_df = spark.read.parquet(str(tmp_path / "campaigns" / "all_traffic"))
    assert (
        collect_sorted_rows(report_df, "campaign", "page_title")
        == [("Winter", "Boots")] * 3
    )


def test_stream_processes_available_input_files(spark, run, tmp_path):
    Dataset(spark, str(tmp_path / "data")).hits.write.parquet(str(tmp_path / "inbox"))
    run("stream page-metrics --data @/data --inbox @/inbox --output @/live")
    metrics_df = spark.read.parquet(str(tmp_path / "live" / "page_metrics"))
    assert (
        collect_sorted_rows(metrics_df, "page_title", "page_views")
        == [("Boots", 1)] * 2
    )


def test_named_queries_can_be_listed_and_saved(spark, run, tmp_path, capsys):
    run("list")
    assert "monthly_views" in capsys.readouterr().out
    run("query monthly_views --data @/data --save @/result")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("202402", 2)
    ]
