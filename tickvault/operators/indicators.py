"""Daily bars and technical indicators per ``(ticker, company_type)``.

Every indicator here works on daily closes, so minute bars are first reduced
to one row per key and trading day with a grouped aggregate that merges
partial results on the map side. Windows then run over daily rows only: a key
has at most one row per calendar day, so a window partition stays small
however many bars a busy ticker trades.

The days of a key are the dates on which it has bars, in order; "the last 14
days" means the last 14 such rows, not calendar days.

``extended_metrics`` derives the metrics row, VWAP, volatility and the last
day's averages and RSI from one daily summary: one scan of the bars, one
shuffle of partial daily buffers, and one shuffle of daily rows by key.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.percent import growth, price_range_percent
from tickvault.functions.timefmt import parse_wire_time, render_wire_time
from tickvault.operators.metrics import earliest, keyed_bars, latest
from tickvault.schemas import EXTENDED_COLUMNS, KEY, METRIC_COLUMNS


def daily_summary(bars: DataFrame) -> DataFrame:
    """One row per key and day (``day`` null for bars without a valid time).

    Besides the daily OHLCV fields it carries what the metrics row and VWAP
    need, so later steps never return to the minute bars: the day's first and
    last time with their opens, and the price-volume sums of complete
    bars (high, low, close and volume all present). A volume beyond 64 bits is null.
    """
    keyed = keyed_bars(bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull()))
    return keyed.groupBy(*KEY, F.to_date("ts").alias("day")).agg(
        earliest("open").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest("close").alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count("volume").alias("volumes"),
        F.count(F.lit(1)).alias("bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        latest("open").alias("last_open"),
        *_price_volume_aggs(),
    )


def _price_volume_aggs() -> list[Column]:
    """Sum of (high + low + close) * volume and of volume, complete bars only.

    Every term is a double before it is added or multiplied, so none can overflow.
    """
    high, low, close, volume = (F.col(c).cast("double") for c in ("high", "low", "close", "volume"))
    complete = (
        F.col("high").isNotNull()
        & F.col("low").isNotNull()
        & F.col("close").isNotNull()
        & F.col("volume").isNotNull()
    )
    return [
        F.sum(F.when(complete, (high + low + close) * volume)).alias("pv"),
        F.sum(F.when(complete, volume)).alias("pv_volume"),
    ]


def daily_bars(bars: DataFrame) -> DataFrame:
    """Daily OHLCV bar per key and trading day, with its minute-bar count."""
    return daily_summary(bars).where(F.col("day").isNotNull()).select(
        *KEY, "day", "open", "high", "low", "close", "volume", "bars"
    )


def _days() -> Window:
    # Undated rows (bars without a valid time) sort after every day, so no
    # frame of a dated row ever reaches them.
    return Window.partitionBy(*KEY).orderBy(F.col("day").asc_nulls_last())


def moving_average(n: int, close: str = "close") -> Column:
    """Mean of the non-null closes of the last ``n`` days; null until day ``n``."""
    frame = _days().rowsBetween(-(n - 1), 0)
    return F.when(F.count(F.lit(1)).over(frame) >= n, F.avg(close).over(frame))


def simple_rsi(n: int = 14, close: str = "close") -> Column:
    """RSI from the plain sums of the last ``n`` daily gains and losses.

    ``100 * G / (G + L)``, 50 when both sums are 0, null until ``n`` changes
    exist (the first ``n`` days). Null changes add nothing. Closes are doubles here, so
    none is too large to subtract.
    """
    value = F.col(close).cast("double")
    change = value - F.lag(value).over(_days())
    frame = _days().rowsBetween(-(n - 1), 0)
    gains = F.coalesce(F.sum(F.when(change > 0, change)).over(frame), F.lit(0.0))
    losses = F.coalesce(F.sum(F.when(change < 0, -change)).over(frame), F.lit(0.0))
    value = F.when(gains + losses == 0, F.lit(50.0)).otherwise(100.0 * gains / (gains + losses))
    return F.when(F.row_number().over(_days()) > n, value)


def daily_indicators(bars: DataFrame) -> DataFrame:
    """Daily close with its 14- and 30-day moving averages and 14-day RSI."""
    return _daily_indicator_rows(daily_bars(bars)).select(
        *KEY, "day", "close", "ma_14", "ma_30", "rsi"
    )


def _daily_indicator_rows(days: DataFrame) -> DataFrame:
    return days.select(
        "*",
        moving_average(14).alias("ma_14"),
        moving_average(30).alias("ma_30"),
        simple_rsi(14).alias("rsi"),
    )


def ma_14(bars: DataFrame) -> DataFrame:
    """14-day moving average of the daily close per key and day."""
    return daily_bars(bars).select(*KEY, "day", moving_average(14).alias("ma_14"))


def ma_30(bars: DataFrame) -> DataFrame:
    """30-day moving average of the daily close per key and day."""
    return daily_bars(bars).select(*KEY, "day", moving_average(30).alias("ma_30"))


def rsi(bars: DataFrame) -> DataFrame:
    """14-day simple-average RSI per key and day."""
    return daily_bars(bars).select(*KEY, "day", simple_rsi(14).alias("rsi"))


def _vwap_of(pv: str = "pv", volume: str = "pv_volume") -> Column:
    return F.try_divide(F.col(pv), F.col(volume) * 3)


def vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted mean typical price over all complete bars per key.

    Price-volume products are summed as doubles, so no long overflows;
    null when the volume sum is 0 or there is no complete bar.
    """
    keyed = keyed_bars(bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull()))
    sums = keyed.groupBy(*KEY).agg(*_price_volume_aggs())
    return sums.select(*KEY, _vwap_of().alias("vwap"))


def daily_return(close: str = "close") -> Column:
    """Percent change of the daily close from the key's previous day."""
    prev = F.lag(close).over(_days())
    return 100 * (F.try_divide(F.col(close).cast("double"), prev.cast("double")) - 1)


def volatility(bars: DataFrame) -> DataFrame:
    """Sample standard deviation of daily percent returns per key.

    The window and the grouping share the key, so Spark shuffles the daily
    rows once for both.
    """
    returns = daily_bars(bars).select(*KEY, daily_return().alias("ret"))
    return returns.groupBy(*KEY).agg(F.stddev_samp("ret").alias("volatility"))


def extended_metrics(bars: DataFrame) -> DataFrame:
    """The sixteen-column row: metrics, VWAP, volatility and last-day indicators.

    One daily summary, one window pass over each key's days and one grouped
    aggregate by key: the window and the aggregate share the key's
    partitioning, so the plan shuffles partial daily buffers once and daily
    rows once, with no join. The undated row of a key (its bars without a
    valid time) sorts last in the window and only feeds the metrics sums.
    """
    days = _daily_indicator_rows(daily_summary(bars)).withColumn("ret", daily_return())
    overflowed = F.col("volume").isNull() & (F.col("volumes") > 0)
    per_key = days.groupBy(*KEY).agg(
        F.when(~F.bool_or(overflowed), F.try_sum("volume")).alias("total_volume"),
        F.max("high").cast("double").alias("max_high"),
        F.min("low").cast("double").alias("min_low"),
        F.min("first_ts").alias("first_time"),
        earliest("open", "first_ts").cast("double").alias("first_open_value"),
        F.max("last_ts").alias("end_time"),
        latest("last_open", "last_ts").cast("double").alias("end_open_value"),
        F.sum("pv").alias("pv"),
        F.sum("pv_volume").alias("pv_volume"),
        F.stddev_samp(F.when(F.col("day").isNotNull(), F.col("ret"))).alias("volatility"),
        F.max_by("ma_14", "day").alias("last_ma_14"),
        F.max_by("ma_30", "day").alias("last_ma_30"),
        F.max_by("rsi", "day").alias("last_rsi"),
    )
    row = per_key.select(
        *METRIC_COLUMNS[:9],
        price_range_percent().alias("price_range_percent"),
        growth().alias("growth"),
        F.col("last_rsi").alias("rsi"),
        _vwap_of().alias("vwap"),
        "volatility",
        F.col("last_ma_14").alias("ma_14"),
        F.col("last_ma_30").alias("ma_30"),
    )
    return row.select(*EXTENDED_COLUMNS)


# Recursive indicators. Each value depends on the previous one, which no
# window frame expresses exactly, so they run per key over the key's daily
# closes with applyInPandas. A group holds one row per trading day of one key:
# its size is bounded by the calendar, not by the bar volume. The per-group
# functions travel to the executors by value, so workers need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RECURSIVE_SCHEMA = "ticker string, company_type string, day date, value double"


def _wilder(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    close = pdf["close"].astype("float64").to_numpy()
    change = np.diff(close, prepend=np.nan)
    change[0] = np.nan
    gain = np.where(np.isnan(change), 0.0, np.maximum(change, 0.0))
    loss = np.where(np.isnan(change), 0.0, np.maximum(-change, 0.0))
    out = np.full(len(close), np.nan)
    if len(close) > n:
        avg_gain = gain[1 : n + 1].mean()
        avg_loss = loss[1 : n + 1].mean()
        for i in range(n, len(close)):
            if i > n:
                avg_gain = (avg_gain * (n - 1) + gain[i]) / n
                avg_loss = (avg_loss * (n - 1) + loss[i]) / n
            total = avg_gain + avg_loss
            out[i] = 50.0 if total == 0 else 100.0 * avg_gain / total
    return pd.DataFrame(
        {
            "ticker": pdf["ticker"].to_numpy(),
            "company_type": pdf["company_type"].to_numpy(),
            "day": pdf["day"].to_numpy(),
            "value": out,
        }
    )


def _ema(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    close = pdf["close"].astype("float64").to_numpy()
    alpha = 2.0 / (n + 1)
    out = np.full(len(close), np.nan)
    current = np.nan
    for i, c in enumerate(close):
        if not np.isnan(c):
            current = c if np.isnan(current) else alpha * c + (1 - alpha) * current
        out[i] = current
    return pd.DataFrame(
        {
            "ticker": pdf["ticker"].to_numpy(),
            "company_type": pdf["company_type"].to_numpy(),
            "day": pdf["day"].to_numpy(),
            "value": out,
        }
    )


def _per_key_daily(bars: DataFrame, fn, n: int, name: str) -> DataFrame:
    closes = daily_bars(bars).select(*KEY, "day", F.col("close").cast("double").alias("close"))
    result = closes.groupBy(*KEY).applyInPandas(lambda pdf: fn(pdf, n), _RECURSIVE_SCHEMA)
    return result.withColumnRenamed("value", name)


def wilder_rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """RSI with Wilder's recursive smoothing of gains and losses.

    On day ``n + 1`` the averages are the means of the first ``n`` gains and
    losses; afterwards ``avg = (avg * (n - 1) + x) / n``. Null before day
    ``n + 1``; 50 when both averages are 0.
    """
    return _per_key_daily(bars, _wilder, n, "rsi")


def ema_close(bars: DataFrame, n: int = 14) -> DataFrame:
    """Exponential moving average of the daily close, ``alpha = 2 / (n + 1)``.

    Seeded with the key's first non-null close; a day with a null close keeps
    the previous value.
    """
    return _per_key_daily(bars, _ema, n, "ema")


def daily_vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted typical price per key and trading day (complete bars)."""
    keyed = keyed_bars(bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull()))
    dated = keyed.where(F.col("ts").isNotNull())
    sums = dated.groupBy(*KEY, F.to_date("ts").alias("day")).agg(*_price_volume_aggs())
    return sums.select(*KEY, "day", _vwap_of().alias("vwap"))


def intraday_volume_profile(bars: DataFrame) -> DataFrame:
    """Mean share of a ticker's daily volume traded in each minute of the session.

    For every ticker and day, each minute's volume is divided by the day's
    (a window over one ticker-day's minutes, at most one row per minute of
    the day); the shares are then averaged over the days on which the ticker
    traded in that minute.
    """
    timed = bars.where(F.col("ticker").isNotNull() & F.col("volume").isNotNull()).select(
        "ticker", parse_wire_time("time").alias("ts"), "volume"
    ).where(F.col("ts").isNotNull())
    per_minute = timed.groupBy(
        "ticker",
        F.to_date("ts").alias("day"),
        F.substring(render_wire_time("ts"), 12, 5).alias("minute_of_day"),
    ).agg(F.try_sum("volume").alias("minute_volume"))
    day_volume = F.try_sum("minute_volume").over(Window.partitionBy("ticker", "day"))
    shares = per_minute.select(
        "ticker",
        "minute_of_day",
        F.try_divide(F.col("minute_volume").cast("double"), day_volume.cast("double")).alias("share"),
    )
    return shares.groupBy("ticker", "minute_of_day").agg(
        F.avg("share").alias("mean_share"), F.count(F.lit(1)).alias("days")
    )
