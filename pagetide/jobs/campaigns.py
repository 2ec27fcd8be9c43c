"""Write traffic reports for the pages in a campaign list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from pagetide.operators.joins import union_by_name
from pagetide.operators.site_reports import campaign_reports
from pagetide.session import run_concurrently
from pagetide.sources.dataset import Inputs

# The measure column to sum for each report.
REPORT_MEASURES = {
    "all_traffic": "measure_count",
    "social_traffic": "sessions",
    "geography_traffic": "region_page_views",
    "media_referrals": "sessions",
}


def write_campaign_reports(
    inputs: Inputs, campaign_pages: DataFrame, output_dir: str
) -> DataFrame:
    """Write each report to a new Parquet directory named after it. Return a summary by campaign, report and page."""
    spark = inputs.hits.sparkSession
    reports = campaign_reports(inputs, campaign_pages)

    def write_report(name: str) -> DataFrame:
        reports[name].write.parquet(f"{output_dir}/{name}")
        report_df = spark.read.schema(reports[name].schema).parquet(
            f"{output_dir}/{name}"
        )
        measure = col(REPORT_MEASURES[name]).cast("double").alias("measure")
        return report_df.select(
            "campaign", lit(name).alias("report"), "page_title", "event_date", measure
        )

    return (
        union_by_name(run_concurrently(spark, write_report, reports).values())
        .groupBy("campaign", "report", "page_title")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_date").alias("days"),
            F.sum("measure").alias("total"),
        )
    )
