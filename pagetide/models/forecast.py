"""Forecasts each channel's daily sessions using a linear trend with multiplicative weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from pagetide.functions.times import EPOCH, DateRange
from pagetide.operators.traffic import MEASURE_TYPES
from pagetide.sources import scratch
from pagetide.sources.partitioned import collect_distinct_days

# The trend of a short history is mostly noise. A ridge penalty halves a slope fitted on this many days,
# and its effect decays with the cube of the history length.
HALF_TREND_DAYS = 28


def _fit_and_predict(series: DataFrame, test_start: date) -> DataFrame:
    """Add `forecast_sessions` to gap-free daily series, fitting all channels at once with window functions."""
    by_channel = Window.partitionBy("channel")
    by_weekday = Window.partitionBy("channel", dayofweek("event_date"))
    day = datediff("event_date", lit(test_start))
    history = when(day < 0, col("actual_sessions"))
    seasonality = coalesce(
        try_divide(avg(history).over(by_weekday), avg(history).over(by_channel)),
        lit(1.0),
    )
    level = try_divide(history, col("pattern"))
    slope = regr_sxy(level, day).over(by_channel) / (
        regr_sxx(level, day).over(by_channel) + HALF_TREND_DAYS**3 / 12
    )
    trend = avg(level).over(by_channel) + slope * (
        day - regr_avgx(level, day).over(by_channel)
    )
    forecast = greatest(trend * col("pattern"), lit(0.0))
    return series.withColumn("pattern", seasonality).withColumn(
        "forecast_sessions", forecast
    )


def channel_forecast(traffic_all: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return forecast and actual sessions per channel for the last `horizon_days`, which are held out from training.

    A loaded day without rows for a channel counts as zero. Days that were never loaded are excluded from training.
    """
    sessions = traffic_all.filter(col("measure_type") == MEASURE_TYPES["sessions"])
    daily = scratch.save(
        sessions.groupBy("channel", "event_date").agg(
            F.sum("measure_count").alias("actual_sessions")
        )
    )
    loaded_days = sorted(collect_distinct_days(daily))
    last_day = max(loaded_days, default=EPOCH)
    test_range = DateRange(last_day - timedelta(horizon_days - 1), last_day)
    training_days = [day for day in loaded_days if day < test_range.start]

    series = (
        daily.filter(col("event_date") < test_range.start)
        .select("channel")
        .distinct()
        .withColumn("event_date", explode(lit(training_days + test_range.days)))
        .join(daily, ["channel", "event_date"], "left")
        .fillna(0.0)
    )
    forecast = _fit_and_predict(series, test_range.start)
    return forecast.filter(test_range.covers()).select(
        "channel", "event_date", "actual_sessions", "forecast_sessions"
    )
