"""The load job pre-aggregates hits before the shuffle without changing report results."""

from datetime import date

from pagetide.functions.times import DateRange
from pagetide.jobs import load
from pagetide.operators.site_reports import SiteReports
from pagetide.sources.dataset import Dataset
from tests.awkward_tables import write_edge_case_tables
from tests.support import collect_sorted_rows


def test_reports_match_baseline_with_flagged_duplicates_and_encoded_titles(
    spark, tmp_path
):
    inputs = Dataset(spark, write_edge_case_tables(tmp_path)).inputs
    february = DateRange(date(2024, 2, 1), date(2024, 2, 29))
    baseline = SiteReports(inputs, february)
    optimized = load.build_window_reports(inputs, february).sharing_work()
    assert (
        collect_sorted_rows(optimized.catalog.rows)
        == collect_sorted_rows(baseline.catalog.rows)
        != []
    )
    for report in load.FACT_REPORTS.values():
        assert collect_sorted_rows(report(optimized)) == collect_sorted_rows(
            report(baseline)
        )
