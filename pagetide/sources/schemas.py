"""Explicit schemas for all tables. Nothing is inferred, so a file with mismatched types fails on read."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _fact_schema(**columns: DataType) -> StructType:
    return schema(page_id=LONG, event_date=DATE, **columns, date_added=DATE)


HITS = schema(
    event_id=LONG,
    event_date=DATE,
    event_ts=TIMESTAMP,
    received_ts=TIMESTAMP,
    user_id=LONG,
    session_id=TEXT,
    event_name=TEXT,
    engagement_seconds=LONG,
    page_title=TEXT,
    full_page_url=TEXT,
    page_referrer=TEXT,
    session_source=TEXT,
    session_medium=TEXT,
    session_channel=TEXT,
    conv_source=TEXT,
    conv_medium=TEXT,
    conv_channel=TEXT,
    country=TEXT,
    region=TEXT,
    city=TEXT,
    device=TEXT,
)
HIT_RETRIES = StructType([*schema(delivery_id=LONG), *HITS])
PAGE_SNAPSHOTS = schema(
    page_url=TEXT, html=TEXT, http_status=INT, redirect_url=TEXT, fetched_ts=TIMESTAMP
)
REFERRAL_SITES = schema(
    media=TEXT, session_source=TEXT, media_type=TEXT, media_subtype=TEXT, notes=TEXT
)
CAMPAIGN_PAGES = schema(campaign=TEXT, page_url=TEXT)

SESSION_EXPORT = schema(
    row_id=LONG,
    pulled_ts=TIMESTAMP,
    page_title=TEXT,
    event_date=DATE,
    session_source=TEXT,
    session_medium=TEXT,
    page_referrer=TEXT,
    session_channel=TEXT,
    sessions=LONG,
    page_views=LONG,
)
CONVERSION_EXPORT = schema(
    row_id=LONG,
    pulled_ts=TIMESTAMP,
    page_title=TEXT,
    event_date=DATE,
    conv_source=TEXT,
    conv_medium=TEXT,
    page_referrer=TEXT,
    conv_channel=TEXT,
    form_submissions=DOUBLE,
    downloads=DOUBLE,
)
ENGAGEMENT_LINES = schema(line_id=LONG, file_name=TEXT, raw_line=TEXT)
ENGAGEMENT_REPORT = schema(
    page_title=TEXT,
    event_date=DATE,
    page_views=LONG,
    total_users=LONG,
    engagement_seconds=LONG,
)

DIM_PAGES = schema(
    page_id=LONG, page_title=TEXT, page_url=TEXT, page_type=TEXT, icon=INT
)
FACTS = {
    "referrals_media": _fact_schema(
        source=TEXT, media=TEXT, media_type=TEXT, media_subtype=TEXT, sessions=LONG
    ),
    "traffic_social": _fact_schema(source=TEXT, sessions=LONG, page_views=LONG),
    "traffic_geography": _fact_schema(
        region=TEXT, country=TEXT, region_page_views=LONG
    ),
    "traffic_all": _fact_schema(
        channel=TEXT,
        measure_type=TEXT,
        measure_count=DOUBLE,
        total_users=LONG,
        engagement_duration=DOUBLE,
        page_views=DOUBLE,
    ),
}
STAR_SCHEMA = ("dim_pages", *FACTS)
# The fact table whose latest `date_added` is the warehouse watermark. Each load writes it last.
WATERMARK_FACT = "traffic_all"
# The measure column used to reconcile each fact table.
FACT_MEASURES = {
    "referrals_media": "sessions",
    "traffic_social": "sessions",
    "traffic_geography": "region_page_views",
    "traffic_all": "measure_count",
}

TABLES = {
    "hits": HITS,
    "archived_hits": HITS,
    "hit_retries": HIT_RETRIES,
    "page_snapshots": PAGE_SNAPSHOTS,
    "referral_sites": REFERRAL_SITES,
    "campaign_pages": CAMPAIGN_PAGES,
    "session_export": SESSION_EXPORT,
    "conversion_export": CONVERSION_EXPORT,
    "engagement_lines": ENGAGEMENT_LINES,
    "dim_pages": DIM_PAGES,
    **FACTS,
}
