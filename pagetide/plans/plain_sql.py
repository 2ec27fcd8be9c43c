"""Plain SQL queries for analysts, using the published star schema and site rules registered as SQL functions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pagetide.functions.sql_functions import register_sql_functions
from pagetide.sources import schemas, scratch
from pagetide.sources.catalog import SqlTables
from pagetide.sources.dataset import Dataset

TEMP_DATABASE = "pagetide_trial"
APPENDED_FROM = date(2024, 1, 1)

MONTHLY_PAGE_TOTALS = """
SELECT '{fact}' AS fact, page_id, lpad(string(year(event_date) * 100 + month(event_date)), 6, '0') AS year_month,
    pages.page_id IS NOT NULL AS known_page, page_title, page_type,
    count(*) AS row_count, sum(double({measure})) AS total
FROM {database}.{fact} LEFT JOIN {database}.dim_pages AS pages USING (page_id)
GROUP BY ALL
"""

REFERRER_REPORT = """
WITH once AS (
    SELECT DISTINCT event_id, event_name, user_id, engagement_seconds,
        stripped_title(page_title) AS page_title,
        referrer_host(page_referrer) AS referrer_host,
        corrected_source(session_source, session_medium, session_channel, page_referrer) AS source,
        corrected_medium(session_source, session_medium, session_channel, page_referrer) AS medium,
        corrected_channel(session_source, session_medium, session_channel, page_referrer) AS channel
    FROM {hits}
    WHERE event_date IS NOT NULL
), totals AS (
    SELECT page_title, referrer_host, source, medium, channel,
        count_if(event_name = 'page_view') AS page_views,
        count(DISTINCT user_id) AS total_users,
        sum(coalesce(engagement_seconds, 0)) AS seconds
    FROM once
    GROUP BY ALL
)
SELECT * EXCEPT (seconds), minutes_and_seconds(try_divide(seconds, total_users)) AS avg_engagement_duration
FROM totals
"""


def warehouse_sql_tables(
    spark: SparkSession, data_dir: str, appended_from: date = APPENDED_FROM
) -> DataFrame:
    """Publish earlier loads as catalog tables, append later loads, and compute monthly page totals in SQL."""
    data = Dataset(spark, data_dir)
    tables = SqlTables(spark, scratch.new_path(spark, "tables"), TEMP_DATABASE)
    initial_facts = {
        name: df.filter(col("date_added") < appended_from)
        for name, df in data.facts.items()
    }
    tables.publish({"dim_pages": data.pages, **initial_facts})
    tables.update(data.facts)
    measures = schemas.FACT_MEASURES.items()
    queries = (
        MONTHLY_PAGE_TOTALS.format(database=tables.database, fact=fact, measure=name)
        for fact, name in measures
    )
    return spark.sql("UNION ALL".join(queries))


def sql_referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate views, users and engagement by page, referrer host and corrected attribution in one SQL statement."""
    data = Dataset(spark, data_dir)
    register_sql_functions(spark, data.site)
    return spark.sql(REFERRER_REPORT, hits=data.hits)
