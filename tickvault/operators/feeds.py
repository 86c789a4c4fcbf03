"""What the two feeds tell together: whether they agree, how trades move prices, and how late bars change metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.codec import decode_records
from tickvault.functions.timefmt import epoch_seconds, minute_start, parse_wire_time, week_monday
from tickvault.operators.trades import distinct_trades, timed_trades
from tickvault.schemas import BAR_RECORD, KEY

#: Minutes over which a trade's effect on the price is measured.
IMPACT_MINUTES = (1, 5, 30)
#: Exchange time is so many hours ahead of UTC.
EXCHANGE_OFFSET_HOURS = 7


def reconcile_feeds(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Per ticker and day: minutes that each feed covers, and how far they agree in the shared ones.

    Each feed is reduced to one row per ticker and minute, with its own figures only, before the two are joined.
    The join hashes the minutes with trades: one short row each, however many trades they have.
    """
    timed_bars = bars.where(F.col("ticker").isNotNull()).withColumn("ts", parse_wire_time("time")).where(F.col("ts").isNotNull())
    from_bars = timed_bars.groupBy("ticker", minute_start("ts").alias("minute")).agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.max("volume").alias("bar_volume")
    )
    from_trades = timed_trades(distinct_trades(trades)).groupBy("ticker", minute_start("ts").alias("minute")).agg(
        F.max("averagePrice").alias("highest_price"), F.min("averagePrice").alias("lowest_price"), F.try_sum("volume").alias("trade_volume")
    )
    minutes = from_bars.withColumn("bar", F.lit(1)).join(
        from_trades.withColumn("trade", F.lit(1)).hint("shuffle_hash"), ["ticker", "minute"], "full"
    )
    conflict = (F.col("highest_price") > F.col("high")) | (F.col("lowest_price") < F.col("low"))
    shared = F.col("bar").isNotNull() & F.col("trade").isNotNull()
    return minutes.groupBy("ticker", F.to_date("minute").alias("day")).agg(
        F.count("bar").alias("bar_minutes"),
        F.count("trade").alias("trade_minutes"),
        F.count_if(shared).alias("shared_minutes"),
        F.count_if(shared & conflict).alias("price_conflicts"),
        F.try_sum(F.when(shared, F.col("bar_volume"))).alias("bar_volume"),
        F.try_sum(F.when(shared, F.col("trade_volume"))).alias("trade_volume"),
    )


def price_impact(trades: DataFrame, minutes: tuple[int, ...] = IMPACT_MINUTES) -> DataFrame:
    """Mean percent move of the price in the ``minutes`` after trades of each investor segment and side.

    The price at a moment is the mean of the latest second with trades on that date. It is looked up
    by a window over a ticker's day in the order of time: the frame reaches as far ahead as the span, and its
    last row has the price. Trades of one second with equal price, segment and side are one row there. A trade counts
    if its ticker still trades when the span has passed.
    """
    priced = timed_trades(distinct_trades(trades)).where(F.col("averagePrice") > 0)
    rows = priced.groupBy("ticker", F.to_date("ts").alias("day"), epoch_seconds("ts").alias("at"), "investorType", "orderType", "averagePrice").agg(
        F.count(F.lit(1)).alias("n")
    )
    day = Window.partitionBy("ticker", "day")
    order = day.orderBy("at")
    second = order.rangeBetween(0, 0)
    price = F.sum(F.col("averagePrice") * F.col("n")).over(second) / F.sum("n").over(second)
    rows = rows.withColumns({"price": price, "closes": F.max("at").over(day)})
    later = [
        F.struct(F.lit(m).alias("minutes"), F.when(F.col("closes") >= F.col("at") + 60 * m, F.last("price").over(order.rangeBetween(0, 60 * m))).alias("price"))
        for m in minutes
    ]
    moves = rows.withColumn("later", F.array(*later)).select(
        "investorType", "orderType", "averagePrice", "n", F.inline("later").alias("minutes", "later_price")
    )
    move = (F.col("later_price") / F.col("averagePrice") - 1) * 100
    return moves.where("later_price is not null").groupBy("minutes", "investorType", "orderType").agg(
        F.sum("n").alias("trades"), (F.sum(move * F.col("n")) / F.sum("n")).alias("mean_move")
    )


def next_run(moment: Column) -> Column:
    """The first weekly run (Saturday, 10:25) after a moment, both in exchange time."""
    run = lambda weeks: F.date_add(week_monday(moment), 5 + 7 * weeks).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(10), mins=F.lit(25))
    return F.when(moment < run(0), run(0)).otherwise(run(1))


def restated_metrics(messages: DataFrame) -> DataFrame:
    """Volume, high and low of every weekly metrics run as published, and as they are with all bars known now.

    A run covers the bars before its week, and published those whose message had arrived by then. Bars are first
    reduced to one row per key, run that covers them first, and run that knew them first. Running
    totals over the runs then give both figures, so each bar is read once however many runs there are.
    """
    local = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(
        secs=(F.unix_micros("timestamp") / 1_000_000).cast("decimal(18,6)") + 3600 * EXCHANGE_OFFSET_HOURS
    )
    arrived = messages.select(next_run(local).alias("known"), "value")
    first, last = (F.lit(run).cast("timestamp_ntz") for run in arrived.agg(F.min("known").cast("string"), F.max("known").cast("string")).first())
    bars = arrived.select("known", F.inline(decode_records("value", BAR_RECORD)))
    covered = F.date_add(week_monday("ts"), 12).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(10), mins=F.lit(25))
    figures = {"volume": F.try_sum, "high": F.max, "low": F.min}
    rows = (
        bars.withColumn("ts", parse_wire_time("time"))
        .where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull() & F.col("ts").isNotNull())
        .select("ticker", F.col("companyType").alias("company_type"), "known", F.greatest(covered, first).alias("covered"), *figures)
        .where(F.col("covered") <= last)
        .groupBy(*KEY, "covered", "known")
        .agg(*(total(c).alias(c) for c, total in figures.items()))
    )
    now = rows.select(*KEY, F.col("covered").alias("run_at"), *figures)
    then = rows.select(*KEY, F.greatest("covered", "known").alias("run_at"), *(F.col(c).alias(f"published_{c}") for c in figures))
    weeks = now.groupBy(*KEY).agg(F.min("run_at").alias("first")).select(
        *KEY, F.explode(F.sequence("first", last, F.make_dt_interval(days=F.lit(7)))).alias("run_at")
    )
    both = [(c, figures[c.removeprefix("published_")]) for name in figures for c in (f"published_{name}", name)]
    steps = (
        now.unionByName(then, allowMissingColumns=True)
        .unionByName(weeks, allowMissingColumns=True)
        .groupBy(*KEY, "run_at")
        .agg(*(total(c).alias(c) for c, total in both))
    )
    so_far = Window.partitionBy(*KEY).orderBy("run_at")
    totals = steps.select("run_at", *KEY, *(total(c).over(so_far).alias(c) for c, total in both))
    same = [F.col(c).eqNullSafe(F.col(f"published_{c}")) for c in figures]
    return totals.withColumn("changed", ~(same[0] & same[1] & same[2]))
