"""Alerts on live trading, raised while what they tell of is going on."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickvault.functions.timefmt import minute_start
from tickvault.operators.feeds import EXCHANGE_OFFSET_HOURS
from tickvault.operators.joins import join_dimension
from tickvault.operators.trades import timed_trades
from tickvault.schemas import BAR_FIELDS, TRADE_FIELDS
from tickvault.sinks.changelog import start_changelog
from tickvault.sources.topics import TopicSpec, read_topic
from tickvault.streaming.ingest import trade_rows

#: A minute is remarkable from so many times a ticker's usual volume on.
SPIKE_TIMES = 5

#: Seconds of trading time without a message after which a ticker is silent.
SILENCE_SECONDS = 240
#: Continuous trading from Monday to Friday, in seconds of the exchange's day.
SESSIONS = ((33_300, 41_400), (46_800, 52_200))
SECOND, DAY = 1_000_000, 86_400_000_000


def usual_minute_volume(bars: DataFrame) -> DataFrame:
    """Each ticker's mean volume over the archived minutes with trades, copies of a bar counted once."""
    traded = bars.where(F.col("ticker").isNotNull() & (F.col("volume") > 0)).select(*BAR_FIELDS).distinct()
    return traded.groupBy("ticker").agg(F.avg(F.col("volume").cast("double")).alias("usual_volume"))


def volume_spikes(trades: DataFrame, usual: DataFrame, times: float = SPIKE_TIMES) -> DataFrame:
    """Minutes whose trades add up to ``times`` a ticker's usual volume, with the second that reached it.

    On a stream this updates with every batch, so an alert comes as soon as the volume is there. Trades may
    arrive in any order and more than once. The state holds each trade's fields and, per ticker
    and minute, the volume of each of its seconds.
    """
    rows = timed_trades(trades.where(F.col("volume") > 0)).dropDuplicates(TRADE_FIELDS)
    of_second = [F.sum(F.when(F.second("ts") == s, F.col("volume").cast("double"))).alias(f"s{s}") for s in range(60)]
    minutes = join_dimension(
        rows.groupBy("ticker", minute_start("ts").alias("minute")).agg(F.try_sum("volume").alias("volume"), *of_second), usual, "ticker", "inner"
    )
    needed = times * F.col("usual_volume")
    seconds = F.array(*(F.coalesce(f"s{s}", F.lit(0.0)) for s in range(60)))
    # The seconds before the volume is reached: those after which it still falls short.
    short = F.aggregate(
        seconds,
        F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("seconds")),
        lambda done, volume: F.struct(
            (done["sum"] + volume).alias("sum"),
            (done["seconds"] + F.when(done["sum"] + volume < needed, 1).otherwise(0)).alias("seconds"),
        ),
    )["seconds"]
    alerts = minutes.withColumn("short", short).where("short < 60")
    return alerts.select(
        "ticker", "minute", (F.col("minute") + F.make_dt_interval(secs=F.col("short"))).alias("alert_time"), "volume", "usual_volume"
    )


def start_volume_alerts(
    spark: SparkSession,
    topic: TopicSpec,
    usual: DataFrame,
    changelog_dir: str,
    checkpoint_dir: str,
    times: float = SPIKE_TIMES,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep volume alerts current from the trade topic in a changelog folder.

    Read them with ``sinks.changelog.current_view(spark, changelog_dir, ["ticker", "minute"])``.
    """
    alerts = volume_spikes(trade_rows(spark, topic, checkpoint_dir), usual, times)
    return start_changelog(alerts, changelog_dir, checkpoint_dir, available_now=available_now, processing_time=processing_time)


def silent_from(at: Column, seconds: int = SILENCE_SECONDS) -> Column:
    """When ``seconds`` of trading time have passed after a moment, on the same exchange date; null if never.

    Both are microseconds since 1970, in UTC.
    """
    local = at + EXCHANGE_OFFSET_HOURS * 3600 * SECOND
    day = F.floor(local / DAY).cast("long")
    clock = local - day * DAY
    passed = F.lit(seconds * SECOND)
    for opens, closes in SESSIONS:
        passed = passed + F.greatest(F.lit(0), F.least(clock, F.lit(closes * SECOND)) - opens * SECOND)
    moment, earlier = F.lit(None).cast("long"), 0
    for opens, closes in SESSIONS:
        length = (closes - opens) * SECOND
        moment = F.coalesce(moment, F.when(passed <= earlier + length, passed - earlier + opens * SECOND))
        earlier += length
    weekday = F.pmod(day + 3, F.lit(7)) < 5  # 1970 began on a Thursday
    return F.when(weekday, moment + day * DAY - EXCHANGE_OFFSET_HOURS * 3600 * SECOND)


def follow_ticker(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Silences of one ticker that began or ended with this batch.

    The state holds the last message and when silence begins after it (-1 for never); a timer is set to that moment.
    """
    found = []
    if state.hasTimedOut:
        last, alert = state.get
        found.append((key[0], last, alert, None))
        state.update((last, alert))
    else:
        rows = pd.concat(batches).sort_values("at")
        last, alert = state.get if state.exists else (None, -1)
        for at, next_alert in zip(rows["at"].tolist(), rows["alert"].tolist()):
            if last is not None and at < last:
                continue
            if 0 <= alert < at:
                found.append((key[0], last, alert, at))
            last, alert = at, next_alert
        state.update((last, alert))
        # Watermarks count milliseconds, and a timer goes off once the watermark is past it.
        if alert >= 0:
            state.setTimeoutTimestamp(max(-(-alert // 1000) - 1, state.getCurrentWatermarkMs() + 1))
    columns = ["ticker", "last_message", "alert_time", "resumed_at"]
    yield pd.DataFrame(found, columns=columns).astype({c: "Int64" for c in columns[1:]})


def silences(messages: DataFrame, seconds: int = SILENCE_SECONDS, delay: str = "0 seconds") -> DataFrame:
    """Alerts for tickers whose messages stop during trading hours, from a stream of messages.

    A message belongs to the ticker in its key. An alert comes while the silence lasts, as soon as messages of others
    show that its time has come, and again with ``resumed_at`` when the ticker's messages resume. Messages that are
    read more than ``delay`` after later ones are left out.
    """
    at = F.unix_micros("timestamp")
    rows = messages.where("key is not null").withWatermark("timestamp", delay).select(
        F.col("key").cast("string").alias("ticker"), "timestamp", at.alias("at"), F.coalesce(silent_from(at, seconds), F.lit(-1)).alias("alert")
    )
    found = rows.groupBy("ticker").applyInPandasWithState(
        follow_ticker,
        "ticker string, last_message long, alert_time long, resumed_at long",
        "last long, alert long",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    return found.select("ticker", *(F.timestamp_micros(c).alias(c) for c in ("last_message", "alert_time", "resumed_at")))


def start_silence_alerts(
    spark: SparkSession,
    topic: TopicSpec,
    changelog_dir: str,
    checkpoint_dir: str,
    seconds: int = SILENCE_SECONDS,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep silence alerts current from the trade topic in a changelog folder.

    Read them with ``sinks.changelog.current_view(spark, changelog_dir, ["ticker", "last_message"])``.
    """
    alerts = silences(read_topic(spark, topic, checkpoint_dir), seconds)
    return start_changelog(alerts, changelog_dir, checkpoint_dir, available_now=available_now, processing_time=processing_time)
