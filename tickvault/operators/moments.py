"""Trades in the order of time: the bar that was known when each was made, and bursts of trading.

Both work within one ticker's trading day, so a ticker with much of all trades is
spread over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timefmt import epoch_seconds, parse_wire_time
from tickvault.operators.trades import distinct_trades, timed_trades

#: Seconds from a minute bar's time to its end, when it becomes known.
BAR_SECONDS = 60
#: Seconds without a trade that end a burst, and the trades that make one.
QUIET_SECONDS, BURST_TRADES = 60, 5


def trades_with_last_bar(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Each trade with the last bar of its ticker and date that had ended when it was made.

    Copies of a trade count once. Bars need a close; of several at one time the highest close counts.
    ``premium`` is the percentage by which the trade's price exceeds that close. Trades before
    the day's first bar has ended have nulls there.

    Bars and trades are merged into one sequence by a single shuffle and sort, in which the last bar is
    carried forward; joining on a range of times would pair each trade with all bars before it.
    """
    none = lambda kind: F.lit(None).cast(kind)
    facts = ("orderType", "investorType", "volume", "averagePrice")
    made = timed_trades(distinct_trades(trades)).select(
        "ticker", F.to_date("ts").alias("day"), epoch_seconds("ts").alias("at"), "ts", F.struct(*facts).alias("trade"), none("struct<at: timestamp_ntz, close: bigint>").alias("bar")
    )
    bar_ts = bars.where("ticker is not null and close is not null").select("ticker", "close", parse_wire_time("time").alias("ts"))
    ended = (
        bar_ts.where("ts is not null")
        .groupBy("ticker", "ts")
        .agg(F.max("close").alias("close"))
        .select(
            "ticker", F.to_date("ts").alias("day"), (epoch_seconds("ts") + BAR_SECONDS).alias("at"), none("timestamp_ntz").alias("ts"),
            none(made.schema["trade"].dataType).alias("trade"), F.struct(F.col("ts").alias("at"), "close").alias("bar"),
        )
    )
    # A bar that ends in the second of a trade comes before it.
    so_far = Window.partitionBy("ticker", "day").orderBy("at", F.col("trade").isNotNull())
    known = F.last("bar", ignorenulls=True).over(so_far)
    return made.unionByName(ended).withColumn("known", known).where("trade is not null").select(
        "ticker", F.col("ts").alias("traded_at"), "trade.*", F.col("known.at").alias("bar_time"), F.col("known.close").alias("bar_close"),
        (F.try_divide("trade.averagePrice", "known.close") * 100 - 100).alias("premium"),
    )


def trading_bursts(trades: DataFrame, quiet_seconds: int = QUIET_SECONDS, least_trades: int = BURST_TRADES) -> DataFrame:
    """Spells of trading in a ticker without a pause of ``quiet_seconds``, of ``least_trades`` trades or more.

    Copies of a trade count once. ``buy_share`` is the part of the volume that buyers
    started, null without volume. A spell ends with its date.
    """
    timed = timed_trades(distinct_trades(trades)).withColumn("day", F.to_date("ts"))
    bought = F.col("orderType").startswith("Buy")
    # Trades of one second are added up first, on the side that reads them.
    seconds = timed.groupBy("ticker", "day", "ts").agg(
        F.count(F.lit(1)).alias("trades"),
        F.try_sum("volume").alias("volume"),
        F.try_sum(F.when(bought, F.col("volume"))).alias("bought"),
        F.max("averagePrice").alias("high"),
        F.min("averagePrice").alias("low"),
    )
    spell = F.session_window("ts", f"{quiet_seconds} seconds")
    return (
        seconds.groupBy("ticker", "day", spell.alias("spell"))
        .agg(
            F.min("ts").alias("started"), F.max("ts").alias("ended"), F.sum("trades").alias("trades"),
            F.try_sum("volume").alias("volume"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.try_divide(F.coalesce(F.try_sum("bought"), F.lit(0)).cast("double"), F.try_sum("volume")).alias("buy_share"),
        )
        .where(F.col("trades") >= least_trades)
        .drop("day", "spell")
    )
