"""Operators over the trade index.

The trade index receives every page of trades as delivered, and pages
overlap, so one trade usually appears as several identical rows. Trades carry
no id: reports that count trades first drop exact copies (identical rows in
all eight columns), which also merges trades that were genuinely identical
and cannot be told apart.

All grouped steps merge partial results before the shuffle, so a heavily
followed ticker is reduced on each map task rather than collected in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timefmt import minute_start, parse_wire_time
from tickvault.schemas import TRADE_FIELDS


def distinct_trades(trades: DataFrame) -> DataFrame:
    """Trades with exact copies removed (nulls equal to nulls)."""
    return trades.select(*TRADE_FIELDS).distinct()


def timed_trades(trades: DataFrame) -> DataFrame:
    """Trades with a ticker and a valid wire time, with the parsed ``ts``."""
    return trades.where(F.col("ticker").isNotNull()).withColumn(
        "ts", parse_wire_time("time")
    ).where(F.col("ts").isNotNull())


def latest_ticks(trades: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` latest trades of each ticker; rows unchanged, copies separate.

    Rows at the cut-off time fill the remaining places in the order of their
    other columns (ascending, nulls first), so the choice is the same on every
    run. ``row_number() <= n`` lets Spark insert a partial per-ticker limit
    before the shuffle, so each map task sends at most ``n`` rows per ticker.
    """
    tie_break = [F.col(c).asc_nulls_first() for c in TRADE_FIELDS if c != "ticker"]
    window = Window.partitionBy("ticker").orderBy(F.col("ts").desc(), *tie_break)
    ranked = timed_trades(trades).withColumn("_rank", F.row_number().over(window))
    return ranked.where(F.col("_rank") <= n).select(*TRADE_FIELDS)


def minute_aggs() -> list[Column]:
    """Of trades in the first or last second, the smallest or largest price counts."""
    price = F.col("averagePrice")
    return [
        F.min_by(price, F.struct("ts", price.isNull(), price)).alias("open"),
        F.max("averagePrice").alias("high"),
        F.min("averagePrice").alias("low"),
        F.max_by(price, F.struct("ts", price.isNotNull(), price)).alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per ticker from already de-duplicated trades."""
    timed = timed_trades(trades)
    return timed.groupBy("ticker", minute_start("ts").alias("minute")).agg(*minute_aggs())


def bars_from_trades(trades: DataFrame) -> DataFrame:
    """One-minute bars per ticker from the trade index, copies counted once."""
    return minute_bars(distinct_trades(trades))


def flow_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("trades"), F.try_sum("volume").alias("volume")]


def investor_flow(trades: DataFrame) -> DataFrame:
    """Trade count and volume per ticker, order side and investor segment."""
    return distinct_trades(trades).groupBy("ticker", "orderType", "investorType").agg(*flow_aggs())


def approx_trade_size_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile trade size per ticker and segment.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially like a sum. Its rank error is at most ``n / accuracy``
    and every answer is a volume of the group; ``n`` is exact.
    """
    rows = distinct_trades(trades).where(F.col("ticker").isNotNull() & F.col("volume").isNotNull())
    return rows.groupBy("ticker", "investorType").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "ticker",
        "investorType",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def row_fingerprint(columns: list[str]) -> Column:
    """64-bit hash of a row's values; equal rows (nulls included) hash alike."""
    return F.xxhash64(*[F.col(c) for c in columns])


def approx_distinct_trades(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct trades and exact rows per ticker.

    HyperLogLog++ over a 64-bit fingerprint of the whole row; with the default
    relative standard deviation of 1% the estimate stays well within 5%.
    """
    rows = trades.where(F.col("ticker").isNotNull())
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(row_fingerprint(TRADE_FIELDS), rsd).alias("distinct_trades"),
    )


def tick_replay_report(trades: DataFrame) -> DataFrame:
    """Per ticker and day: rows, distinct rows and the most copies of one row."""
    timed = timed_trades(trades).select(*TRADE_FIELDS, F.to_date("ts").alias("trade_date"))
    copies = timed.groupBy(*TRADE_FIELDS, "trade_date").agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("ticker", "trade_date").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("copies").alias("max_copies"),
    )
