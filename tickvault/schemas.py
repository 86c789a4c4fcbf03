"""Schemas and column orders shared by every job.

Wire and archive records keep the feed's camelCase names and ``time`` as text,
so archived files stay readable by any consumer of the topic. Analytical
outputs use snake_case names and typed, zone-less timestamps.
"""

from pyspark.sql import types as T

# Bar record as carried on the bar topic and stored in the JSON archive.
BAR_FIELDS = ["time", "open", "high", "low", "close", "volume", "ticker", "companyType"]
BAR_RECORD = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("open", T.LongType()),
        T.StructField("high", T.LongType()),
        T.StructField("low", T.LongType()),
        T.StructField("close", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("companyType", T.StringType()),
    ]
)

# Trade record as carried on the trade topic and stored in the trade index.
TRADE_FIELDS = [
    "ticker",
    "time",
    "orderType",
    "investorType",
    "volume",
    "averagePrice",
    "orderCount",
    "prevPriceChange",
]
TRADE_RECORD = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("orderType", T.StringType()),
        T.StructField("investorType", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("averagePrice", T.DoubleType()),
        T.StructField("orderCount", T.IntegerType()),
        T.StructField("prevPriceChange", T.DoubleType()),
    ]
)

# Envelope of a topic message, as a Kafka source delivers it.
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Grouping key of every per-ticker metric.
KEY = ["ticker", "company_type"]

# The eleven columns of the metrics row, in serving-table order.
METRIC_COLUMNS = [
    "ticker",
    "company_type",
    "total_volume",
    "max_high",
    "min_low",
    "first_time",
    "first_open_value",
    "end_time",
    "end_open_value",
    "price_range_percent",
    "growth",
]

# The five indicator columns of the extended serving table.
INDICATOR_COLUMNS = ["rsi", "vwap", "volatility", "ma_14", "ma_30"]

EXTENDED_COLUMNS = METRIC_COLUMNS + INDICATOR_COLUMNS

METRICS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_type", T.StringType()),
        T.StructField("total_volume", T.LongType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("first_time", T.TimestampNTZType()),
        T.StructField("first_open_value", T.DoubleType()),
        T.StructField("end_time", T.TimestampNTZType()),
        T.StructField("end_open_value", T.DoubleType()),
        T.StructField("price_range_percent", T.DoubleType()),
        T.StructField("growth", T.DoubleType()),
    ]
)

EXTENDED_METRICS = T.StructType(
    METRICS.fields + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
)
