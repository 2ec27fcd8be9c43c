"""Tests for exposing the star schema as catalog tables and the site's rules as SQL functions."""

import re
from datetime import date
from itertools import product
from uuid import uuid4

import pytest
from pyspark.sql.functions import call_function

from pagetide.functions.attribution import UNPREFIXED_SCOPE
from pagetide.functions.sql_functions import register_sql_functions
from pagetide.functions.times import minutes_and_seconds
from pagetide.functions.urls import secure_host
from pagetide.operators.traffic import correct_traffic
from pagetide.settings import parse_sites
from pagetide.sources.catalog import SqlTables
from tests.support import evaluate, collect_sorted_rows, stored_files, table

LOADS = [date(2024, 2, day) for day in (5, 12, 19)]
PAGES = [
    (page_id, title)
    for page_id, title in enumerate(
        [None, "", " Padded ", "水路 🌱", "Home", "Home"], -2
    )
]
CUSTOM_SETTINGS = r"""
[[sites]]
host = "shop.test"
title_suffix = " it's \\ ${spark.app.name} {x}"

[[attribution]]
all = { source_has = "o'.\\", medium_is = ["cpc", "$"] }
set = { source = "it's ours", channel = "" }

[[attribution]]
any = { source_is = "it's ours", referrer_missing = true }
clear = ["medium"]
"""


@pytest.fixture
def tables(spark, tmp_path):
    sql_tables = SqlTables(spark, str(tmp_path), f"test_{uuid4().hex}", buckets=3)
    sql_tables.publish(
        {
            "dim_pages": table(spark, "dim_pages", PAGES),
            "traffic_social": social(spark, LOADS[:1]),
        }
    )
    return sql_tables


def social(spark, load_dates, sessions=1):
    rows = [
        (page_id, load_date, source, sessions, 2, load_date)
        for load_date in load_dates
        for page_id, source in [*PAGES, (77, "x")]
    ]
    return table(spark, "traffic_social", rows * 2)


def test_incremental_loads_append_and_still_join_without_shuffle(
    spark, tables, tmp_path, capsys
):
    files_before = stored_files(tmp_path)
    for _ in range(2):
        tables.update(
            {
                "dim_pages": table(spark, "dim_pages", PAGES),
                "traffic_social": social(spark, LOADS),
            }
        )
    assert files_before.items() < stored_files(tmp_path).items()
    assert collect_sorted_rows(tables.table("traffic_social")) == collect_sorted_rows(
        social(spark, LOADS)
    )

    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    reregistered_tables = SqlTables(
        new_session, str(tmp_path), f"test_{uuid4().hex}"
    ).register()
    for database in (tables.database, reregistered_tables.database):
        joined_df = new_session.sql(
            f"FROM {database}.traffic_social JOIN {database}.dim_pages USING (page_id) SELECT *"
        )
        assert len(joined_df.collect()) == 2 * len(LOADS) * len(PAGES)
        joined_df.explain()
        assert set(re.findall("SortMergeJoin|Exchange", capsys.readouterr().out)) == {
            "SortMergeJoin"
        }


def test_changed_rows_and_republishing_overwrite_table(spark, tables):
    restated_df = social(spark, LOADS[:2], sessions=9)
    tables.update(
        {
            "dim_pages": table(spark, "dim_pages", PAGES[1:]),
            "traffic_social": restated_df,
        }
    )
    assert collect_sorted_rows(tables.table("traffic_social")) == collect_sorted_rows(
        restated_df
    )
    assert (
        collect_sorted_rows(tables.table("dim_pages"), "page_id", "page_title")
        == PAGES[1:]
    )

    for df in (restated_df, restated_df.limit(0)):
        tables.publish({"traffic_social": df})
        assert collect_sorted_rows(
            tables.table("traffic_social")
        ) == collect_sorted_rows(df)


@pytest.mark.parametrize("own", [False, True])
def test_sql_traffic_corrections_match_dataframe_implementation(
    spark, site, capsys, own
):
    site = parse_sites(CUSTOM_SETTINGS)[0] if own else site
    titles = [None, f"A{site.title_suffix} B{site.title_suffix}"]
    sources = [
        None,
        "t.co",
        "lnkd\nin",
        "mail.google.com",
        "l.instagram",
        "o'x\\",
        "o'x",
    ]
    combinations = product(
        titles,
        sources,
        [None, "cpc", "sf", "$"],
        [None, "Direct"],
        [None, "", "https://t.co/"],
    )
    input_df = spark.createDataFrame(
        combinations, ["page_title", *UNPREFIXED_SCOPE, "page_referrer"]
    )

    register_sql_functions(spark, site, "tried_")
    select_exprs = ", ".join(
        f"tried_corrected_{field}(source, medium, channel, page_referrer)"
        for field in UNPREFIXED_SCOPE
    )
    sql_df = spark.sql(
        f"SELECT tried_stripped_title(page_title), {select_exprs}, page_referrer FROM {{rows}}",
        rows=input_df,
    )
    assert collect_sorted_rows(sql_df) == collect_sorted_rows(
        correct_traffic(input_df, UNPREFIXED_SCOPE, site)
    )
    sql_df.explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "expression", "values", "kind"),
    [
        (
            "referrer_host",
            secure_host,
            [None, "", "http://a/b", "https://a/?u=https://b/c", "plain"],
            "string",
        ),
        (
            "minutes_and_seconds",
            minutes_and_seconds,
            [None, 0.0, 0.5, 1.5, 59.6, -1.0, 3600.0, 1e12],
            "double",
        ),
    ],
)
def test_sql_helper_functions_match_column_expressions(
    spark, site, name, expression, values, kind
):
    register_sql_functions(spark, site)
    sql_results = evaluate(
        spark, lambda column: call_function(name, column), values, kind
    )
    assert sql_results == evaluate(spark, expression, values, kind)
