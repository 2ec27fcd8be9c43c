"""Tests that named queries return the same results as their equivalent SQL statements, where those exist."""

import pytest

from pagetide.plans import named_queries, sql
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_table, run_duckdb_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def assert_query_matches_sql(spark, name, folder):
    expected = run_duckdb_sql(sql.statement(name), folder)
    assert expected.num_rows > 0
    assert_same_table(QUERIES[name](spark, folder).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "all_traffic",
        "campaign_report",
        "traffic_coverage",
        "weekly_top_pages",
        "reclassify_media_facts",
    ],
)
def test_query_matches_sql_with_lookups_too_large_to_broadcast(
    spark, awkward, nothing_fits_a_broadcast, name
):
    assert_query_matches_sql(spark, name, awkward)
