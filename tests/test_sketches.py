"""Test that sketch estimates stay within error bounds, including on inputs too large for exact results."""

from datetime import date, timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence
from pytest import approx

from pagetide.operators import sketches
from tests.support import hit, collect_sorted_rows, table


def generate_hits(spark, num_hits, **column_exprs):
    """Generate `num_hits` hits and duplicate every tenth. Column overrides are SQL expressions over `id`."""
    id_col = explode(
        concat(
            sequence(lit(0), lit(num_hits - 1)),
            sequence(lit(0), lit(num_hits - 1), lit(10)),
        )
    )
    base_df = (
        table(spark, "hits", [hit()])
        .withColumn("id", id_col)
        .withColumn("id", col("id").cast("long"))
    )
    return base_df.withColumns(
        {
            name: F.expr(expr)
            for name, expr in {"event_id": "id", **column_exprs}.items()
        }
    ).drop("id")


def test_reach_deduplicates_users_across_days(spark, site):
    bulk_df = generate_hits(
        spark,
        140_000,
        event_date="DATE '2024-01-29' + int(id div 10000)",
        user_id="id % 40000",
    )
    edge_cases = [hit(timedelta(days), page_title="Rare") for days in (0, 1)] + [
        hit(page_title="Nobody", user_id=None)
    ]
    reach_df = sketches.page_reach(
        sketches.daily_reach_sketches(
            bulk_df.unionByName(table(spark, "hits", edge_cases)), site
        )
    )
    expected = {
        ("Home", "all", None): 40_000,
        ("Home", "month", date(2024, 1, 1)): 30_000,
        ("Home", "month", date(2024, 2, 1)): 40_000,
        ("Home", "week", date(2024, 1, 29)): 40_000,
        ("Home", "week", date(2024, 2, 5)): 40_000,
        ("Rare", "all", None): 1,
        ("Rare", "month", date(2024, 2, 1)): 1,
        ("Rare", "week", date(2024, 2, 5)): 1,
    }
    assert {row[:3]: row[3] for row in collect_sorted_rows(reach_df)} == approx(
        expected, rel=0.05
    )


def test_quantile_rank_error_is_within_half_a_percent(spark):
    uniform_df = generate_hits(
        spark, 100_000, engagement_seconds="id * 7919 % 100000 + 1"
    )
    edge_cases = [
        hit(device=None, engagement_seconds=seconds) for seconds in (None, -1, 0)
    ]
    uniform_row, edge_case_row = collect_sorted_rows(
        sketches.engagement_quantiles(
            uniform_df.unionByName(table(spark, "hits", edge_cases))
        )
    )
    assert uniform_row[3] == 100_000
    assert uniform_row[4:] == approx((50_000, 90_000, 99_000), abs=501)
    assert edge_case_row[2:] == (None, 1, 0, 0, 0)


def test_top_referrers_finds_heavy_hitters_in_long_tailed_data(spark):
    referrer_expr = """CASE WHEN id >= 200000 THEN if(id % 2 = 0, '', NULL) WHEN id % 4 = 1 THEN 'hot'
        WHEN id % 500 = 2 THEN 'just enough' WHEN id % 1020 = 0 THEN 'too few' ELSE concat('tail', id) END"""
    actual = collect_sorted_rows(
        sketches.top_referrers(
            generate_hits(spark, 210_000, page_referrer=referrer_expr)
        )
    )
    assert {name: views for name, views, _ in actual} == approx(
        {"hot": 50_000, "just enough": 400}, abs=200
    )
    assert {total for _, _, total in actual} == {200_000}


def test_overlap_covers_every_pair_of_channels(spark, site):
    channel_expr = "CASE WHEN id < 600000 THEN 'A' WHEN id < 1200000 THEN 'B' WHEN id = 1200000 THEN 'C' END"
    hits_df = generate_hits(
        spark,
        1_200_002,
        session_channel=channel_expr,
        user_id="if(id < 600000, id, id - 300000)",
    )
    actual = collect_sorted_rows(sketches.channel_overlap(hits_df, site))
    assert [row[:2] for row in actual] == [("A", "B"), ("A", "C"), ("B", "C")]
    assert [row[2] for row in actual] == approx([900_000, 600_001, 600_001], rel=0.05)
    assert [row[3] for row in actual] == approx([300_000, 0, 0], abs=6_000)
