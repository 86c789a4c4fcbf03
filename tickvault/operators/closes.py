"""Reports over each ticker's daily closes: risk, a trading rule's result, a basket's index.

Minute bars are first reduced to one close per ticker and day, by an aggregate that merges
partial results on the map side. Company types are not told apart. Windows then run over a ticker's days,
of which there is at most one per calendar date, however many bars the ticker has.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickvault.functions.timefmt import epoch_seconds, parse_wire_time
from tickvault.operators.joins import join_dimension
from tickvault.operators.profiles import latest_profile


def each_day() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("day")


def daily_closes(bars: DataFrame) -> DataFrame:
    """``ticker``, ``day`` and ``close``: that of the day's last bar with a positive close.

    Of several bars at that time the highest close counts. Time and close form one decimal
    key (a close has at most 19 digits), so the aggregate stays hash-based.
    """
    timed = bars.where(F.col("ticker").isNotNull() & (F.col("close") > 0)).select(
        "ticker", "close", parse_wire_time("time").alias("ts")
    )
    key = epoch_seconds("ts").cast("decimal(12,0)") * F.lit(Decimal(10**19)) + F.col("close")
    return (
        timed.where(F.col("ts").isNotNull())
        .groupBy("ticker", F.to_date("ts").alias("day"))
        .agg(F.max_by("close", key).alias("close"))
    )


def risk_report(bars: DataFrame) -> DataFrame:
    """Per ticker: its worst day, its deepest fall from a peak, and how it moves with the market.

    The market's return on a date is the plain mean over all tickers with a return then. ``beta`` is null
    for fewer than two returns, and where the market's returns do not vary.
    """
    daily = daily_closes(bars).select(
        "ticker",
        "day",
        ((F.col("close") / F.lag("close").over(each_day()) - 1) * 100).alias("change"),
        ((1 - F.col("close") / F.max("close").over(each_day())) * 100).alias("fall"),
    )
    market = daily.groupBy("day").agg(F.avg("change").alias("market"))
    moved = F.when(F.col("change").isNotNull(), F.col("market"))
    varies = (F.count("change") >= 2) & (F.max(moved) > F.min(moved))
    return daily.join(market, "day").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("change").alias("worst_return"),
        F.max("fall").alias("max_drawdown"),
        F.when(varies, F.try_divide(F.covar_pop("change", moved), F.var_pop(moved))).alias("beta"),
    )


def crossover_backtest(bars: DataFrame, short: int = 14, long: int = 30) -> DataFrame:
    """Growth of holding a ticker only while its short average is above its long one, and of holding it throughout.

    Both start on the ticker's day number ``long``. The averages are compared through exact sums,
    so equal ones never count as above. Without a day to hold over, both growths are null.
    """
    total = lambda n: F.sum(F.col("close").cast("decimal(20,0)")).over(each_day().rowsBetween(1 - n, 0))
    started = F.row_number().over(each_day()) >= long
    change = F.lead("close").over(each_day()) / F.col("close")
    daily = daily_closes(bars).select(
        "ticker",
        F.when(started, change).alias("throughout"),
        F.when(started & (total(short) * long > total(long) * short), change).alias("held"),
    )
    growth = lambda product: (product - 1) * 100
    can_hold = F.count("throughout") > 0
    return daily.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.count("held").alias("days_held"),
        F.when(can_hold, growth(F.coalesce(F.product("held"), F.lit(1.0)))).alias("rule_growth"),
        F.when(can_hold, growth(F.product("throughout"))).alias("hold_growth"),
    )


def basket_index(bars: DataFrame, listings: DataFrame, watchlists: DataFrame, list_name: str) -> DataFrame:
    """Daily index of one watchlist's tickers, weighted by market capitalisation.

    A ticker counts on the days it is a member, if it has shares, a close and an earlier close (from
    a time when it need not have been a member). The index starts from 100 and moves with
    the members' total value. The last step runs over one row per calendar date.
    """
    entries = watchlists.where(F.col("list_name") == list_name).select(
        F.upper(F.trim("ticker")).alias("member"), "added_on", "removed_on"
    )
    on_list = (
        (F.col("ticker") == F.col("member"))
        & (F.col("added_on").isNull() | (F.col("added_on") <= F.col("day")))
        & (F.col("removed_on").isNull() | (F.col("removed_on") > F.col("day")))
    )
    shares = latest_profile(listings).select("ticker", F.col("outstandingShare").alias("shares")).where("shares > 0")
    closes = daily_closes(bars).withColumn("before", F.lag("close").over(each_day())).where("before is not null")
    counted = join_dimension(join_dimension(closes, entries, on_list, "left_semi"), shares, "ticker", "inner")
    value = lambda close: F.sum(F.col(close) * F.col("shares"))
    moves = counted.groupBy("day").agg(F.count(F.lit(1)).alias("members"), (value("close") / value("before")).alias("move"))
    return moves.select("day", "members", (100 * F.product("move").over(Window.orderBy("day"))).alias("index_value"))
