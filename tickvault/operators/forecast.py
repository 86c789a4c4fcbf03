"""Forecasting each ticker's next daily close from its past closes and trades.

A ridge regression, shared by all tickers, learns the percentage change to the next close from recent
changes, the distance to the 14-day average and the day's balance of buyers and sellers. It trains on the earlier
days; the later ones show how far its forecasts are off, beside those of assuming no change.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.closes import daily_closes, each_day
from tickvault.operators.trades import distinct_trades, timed_trades
from tickvault.session import checkpointed

FEATURES = ["change", "week_change", "above_average", "balance"]
AVERAGE_DAYS = 14
#: Share of the days, the last ones, that is kept from training.
HELD_OUT = 0.2


def order_balance(trades: DataFrame) -> DataFrame:
    """Per ticker and day, bought less sold volume as a share of both."""
    timed = timed_trades(distinct_trades(trades))
    signed = F.when(F.col("orderType") == "Buy Up", F.col("volume")).when(F.col("orderType") == "Sell Down", -F.col("volume"))
    balance = F.try_divide(F.sum(signed).cast("double"), F.sum(F.abs(signed)).cast("double"))
    return timed.groupBy("ticker", F.to_date("ts").alias("day")).agg(balance.alias("balance"))


def forecast_features(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """One row per ticker and day with enough past; ``next_change`` is null on the last day.

    A day without trades in the index counts as balanced.
    """
    past = lambda n: F.lag("close", n).over(each_day())
    percent = lambda later, earlier: (later / earlier - 1) * 100
    close = F.col("close")
    average = F.avg("close").over(each_day().rowsBetween(1 - AVERAGE_DAYS, 0))
    daily = daily_closes(bars).select(
        "ticker",
        "day",
        "close",
        percent(close, past(1)).alias("change"),
        percent(close, past(5)).alias("week_change"),
        percent(close, average).alias("above_average"),
        percent(F.lead("close").over(each_day()), close).alias("next_change"),
        F.row_number().over(each_day()).alias("place"),
    )
    rows = daily.where(F.col("place") >= AVERAGE_DAYS).join(order_balance(trades), ["ticker", "day"], "left")
    return rows.drop("place").fillna(0.0, ["balance"])


def next_close_forecast(bars: DataFrame, trades: DataFrame) -> DataFrame:
    """Each ticker's last close and the forecast of its next one, with the errors on held-out days.

    ``forecast_error`` and ``no_change_error`` are mean absolute percentages over ``tested_days``, null
    without such days. Tickers with fewer than ``AVERAGE_DAYS`` days have no row.
    """
    rows = checkpointed(forecast_features(bars, trades))
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    known = rows.where("next_change is not null")
    last_trained = known.agg(F.percentile_approx(number, 1 - HELD_OUT).alias("n")).first()["n"]
    if last_trained is None:
        forecasts = rows.withColumn("expected", F.lit(0.0))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        regression = LinearRegression(labelCol="next_change", predictionCol="expected", regParam=1.0)
        model = Pipeline(stages=[assembler, regression]).fit(known.where(number < last_trained))
        forecasts = model.transform(rows)
    tested = (number >= F.lit(last_trained)) & F.col("next_change").isNotNull()
    newest = lambda value: F.max_by(value, number)
    return forecasts.groupBy("ticker").agg(
        F.max("day").alias("day"),
        newest("close").alias("close"),
        newest(F.col("close") * (1 + F.col("expected") / 100)).alias("forecast"),
        F.count_if(tested).alias("tested_days"),
        F.avg(F.when(tested, F.abs(F.col("next_change") - F.col("expected")))).alias("forecast_error"),
        F.avg(F.when(tested, F.abs("next_change"))).alias("no_change_error"),
    )
