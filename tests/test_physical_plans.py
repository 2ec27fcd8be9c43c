"""Tests that the physical plans of the main reports have the structure they need to scale."""

import re
from dataclasses import replace
from datetime import date
from itertools import pairwise

import pytest

from pagetide.functions.times import DateRange
from pagetide.jobs.load import FACT_REPORTS, prepare_facts
from pagetide.operators import joins, pages, upkeep
from pagetide.operators.reports import declare_unique
from pagetide.operators.site_reports import SiteReports, campaign_titles, site_catalog
from pagetide.plans import traffic
from pagetide.sources import scratch
from pagetide.sources.dataset import Dataset
from tests.awkward_tables import write_edge_case_tables
from tests.support import collect_sorted_rows

# The JVM interprets larger methods instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return Dataset(spark, write_edge_case_tables(tmp_path_factory.mktemp("plans")))


@pytest.fixture(scope="module")
def inputs(data):
    return data.inputs


@pytest.fixture(scope="module")
def february(inputs):
    return SiteReports(inputs, DateRange(date(2024, 2, 1), date(2024, 2, 29)))


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def saved(monkeypatch):
    """Record every DataFrame saved to scratch space during the test."""
    saved_dfs, original_save = [], scratch.save
    monkeypatch.setattr(
        scratch, "save", lambda df: saved_dfs.append(df) or original_save(df)
    )
    return saved_dfs


@pytest.mark.parametrize("fact", FACT_REPORTS)
def test_report_pushes_down_date_filter_and_stays_within_jit_limit(
    february, explain, fact
):
    report_df = FACT_REPORTS[fact](february)
    plan = explain(report_df)
    scans = [block for block in plan.split("\n\n") if "hits.parquet" in block]
    assert scans and all(
        "GreaterThanOrEqual(event_date,2024-02-01)" in scan for scan in scans
    )
    assert not re.search(
        "full_page_url|CartesianProduct|NestedLoop|Python|SinglePartition", plan
    )

    report_df.collect()
    method_sizes = [
        int(size)
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", explain(report_df, "codegen")
        )
    ]
    assert 0 < max(method_sizes) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize("fact", FACT_REPORTS)
def test_broadcast_catalog_filters_hits_before_first_shuffle(february, explain, fact):
    nodes = re.findall(
        r"LeftSemi|- Exchange|FileScan parquet \[event",
        explain(FACT_REPORTS[fact](february), "simple"),
    )
    assert {
        parent for parent, node in pairwise(nodes) if node.startswith("FileScan")
    } == {"LeftSemi"}


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_html_is_filtered_before_parsing_and_never_shuffled_or_broadcast(
    data, explain, saved, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    result_dfs = [
        site_catalog(data.hits, data.snapshots, data.site),
        campaign_titles(data.table("campaign_pages"), data.snapshots),
        upkeep.refresh_page_attributes(data.pages, data.snapshots, data.site),
    ]
    parsing_dfs = [df for df in result_dfs + saved if "page_snapshots" in explain(df)]
    assert len(parsing_dfs) == len(result_dfs)
    for df in parsing_dfs:
        nodes = re.findall(
            r"regexp_extract|BroadcastHashJoin|FileScan parquet \[page_url#\d+,html",
            explain(df, "simple"),
        )
        assert [
            parent for parent, node in pairwise(nodes) if node.startswith("FileScan")
        ] == ["BroadcastHashJoin"]
        exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", explain(df))
        assert exchange_inputs and not any(
            "html" in columns for columns in exchange_inputs
        )


def test_load_scans_hits_three_times_and_stays_within_jit_limit(data, explain, saved):
    facts = prepare_facts(
        SiteReports(data.inputs), data.warehouse_copy("dim_pages"), date(2024, 3, 11)
    )
    scan_counts = {
        df: explain(df).count("hits.parquet") for df in [*saved, *facts.values()]
    }
    assert sum(scan_counts.values()) == 3
    for df in filter(scan_counts.get, scan_counts):
        df.collect()
        method_sizes = [
            int(size)
            for size in re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        ]
        assert 0 < max(method_sizes) < MAX_COMPILED_METHOD_BYTES


def test_all_traffic_scans_hits_three_times_including_catalog(
    spark, data, explain, saved
):
    result_df = traffic.all_traffic(spark, data.folder)
    assert sum(explain(df).count("hits.parquet") for df in [*saved, result_df]) == 3


def test_all_traffic_reuses_partitioning_for_aggregation_join_and_window(
    spark, inputs, explain
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = explain(
            SiteReports(inputs).sharing_work_by_channel().all_traffic(), "simple"
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    nodes = re.findall("Window|SortMergeJoin|Generate|Exchange|Union", plan)
    assert nodes[:5] == ["Window", "SortMergeJoin", "Generate", "Exchange", "Union"]


def test_lookup_size_includes_nested_struct_fields(spark):
    nested_df = spark.range(10).selectExpr(
        "struct(id, struct(repeat('x', 1000) AS text) AS inside) AS outside"
    )
    assert 10_000 < joins.Lookup.of(nested_df).size_bytes < 11_000


@pytest.mark.parametrize("unique", [False, True])
def test_shared_aggregates_produce_identical_reports(inputs, unique):
    site_without_goals = replace(inputs.site, download_goal=None, form_goal=None)
    standalone_reports = SiteReports(
        replace(
            inputs, hits=declare_unique(inputs.hits.distinct()), site=site_without_goals
        )
        if unique
        else inputs
    )
    shared_reports = standalone_reports.sharing_work()
    for build_report in (*FACT_REPORTS.values(), SiteReports.acquisition):
        assert (
            collect_sorted_rows(build_report(shared_reports))
            == collect_sorted_rows(build_report(standalone_reports))
            != []
        )


def test_hits_declared_unique_skip_deduplication_shuffle(inputs, explain):
    def count_shuffles(hits):
        return explain(pages.views_by_page(hits), "simple").count("Exchange")

    assert (
        count_shuffles(inputs.hits),
        count_shuffles(declare_unique(inputs.hits)),
    ) == (2, 1)
    reports = SiteReports(replace(inputs, hits=declare_unique(inputs.hits)))
    assert "event_id" not in explain(reports.page_metrics())
