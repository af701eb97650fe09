"""Next-day trade counts per stock.

Daily trade counts per stock are completed with zero days over the stock's
active span, then forecast with Holt's linear exponential smoothing (level
and trend). The smoothing runs per stock on its short daily series -- one
row per day, so a few hundred values however many trades a day has -- with
``applyInPandas``. The stocks are the groups, and a day's trades are first
reduced to a count by a map-side-combined aggregate.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors receive this module's functions by value, so they need no copy
# of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORECAST_SCHEMA = (
    "stock string, forecast_day date, forecast_trades double, "
    "last_day date, last_day_trades bigint, days_observed int"
)

ALPHA = 0.5
BETA = 0.3


def daily_trade_counts(trades: DataFrame) -> DataFrame:
    """Trades per stock and day, zero-filled from the stock's first trading day
    to the last one of the whole log, so every stock is forecast for the same day."""
    counts = trades.groupBy("stock", "trade_day").agg(F.count(F.lit(1)).alias("trades"))
    last = counts.agg(F.max("trade_day")).first()[0]
    spans = counts.groupBy("stock").agg(F.min("trade_day").alias("_first")).withColumn("_last", F.lit(last))
    days = spans.select(
        "stock", F.explode(F.sequence("_first", "_last", F.expr("interval 1 day"))).alias("trade_day")
    )
    return days.join(counts, ["stock", "trade_day"], "left").select(
        "stock", "trade_day", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades")
    )


def _holt(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("trade_day")
    values = series["trades"].astype(float).tolist()
    level, trend = values[0], 0.0
    for value in values[1:]:
        previous = level
        level = ALPHA * value + (1 - ALPHA) * (level + trend)
        trend = BETA * (level - previous) + (1 - BETA) * trend
    last_day = series["trade_day"].iloc[-1]
    return pd.DataFrame(
        {
            "stock": [series["stock"].iloc[0]],
            "forecast_day": [last_day + pd.Timedelta(days=1)],
            "forecast_trades": [max(level + trend, 0.0)],
            "last_day": [last_day],
            "last_day_trades": [int(values[-1])],
            "days_observed": [len(values)],
        }
    )


def forecast_next_day(daily: DataFrame) -> DataFrame:
    return daily.groupBy("stock").applyInPandas(_holt, schema=FORECAST_SCHEMA)
