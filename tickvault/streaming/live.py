"""Live aggregates kept current from the topics.

Trade pages overlap, so the same trade arrives in many messages. The trade
aggregates first drop records equal in all eight fields across the whole
stream; the state of that step holds one entry per distinct trade seen.
Messages can arrive days or weeks after the trades they carry, so no
watermark bounds it by default; a state store backed by RocksDB
(``spark.sql.streaming.stateStore.providerClass``) keeps it on disk.
Passing a horizon bounds the state instead (``dedup_horizon`` for the
flow, ``horizon`` for minute bars), at the cost of treating trades that
arrive later than that as described on each function.

Aggregates run in update mode: each micro-batch emits the rows of the keys
it changed, and a changelog sink keeps them (see ``sinks.changelog``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.functions.codec import decode_records
from tickvault.functions.timefmt import event_instant, minute_start, parse_wire_time
from tickvault.operators.metrics import end_aggs, extremes_aggs, first_aggs, keyed_bars, with_ratios
from tickvault.operators.trades import flow_aggs, minute_aggs
from tickvault.schemas import BAR_RECORD, KEY, METRIC_COLUMNS, TRADE_FIELDS
from tickvault.sinks.changelog import start_changelog
from tickvault.sources.topics import read_topic
from tickvault.streaming.ingest import bar_rows, trade_rows


def distinct_trade_stream(trades: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Trade records with copies across messages dropped."""
    if dedup_horizon is None:
        return trades.dropDuplicates(TRADE_FIELDS)
    stamped = trades.withColumn("_event", event_instant(parse_wire_time("time")))
    return (
        stamped.withWatermark("_event", dedup_horizon)
        .dropDuplicatesWithinWatermark(TRADE_FIELDS)
        .drop("_event")
    )


def live_minute_bars(trades: DataFrame, horizon: str | None = None) -> DataFrame:
    """One-minute bars per ticker, updated as trades arrive.

    Without ``horizon`` copies are dropped across the whole stream and every
    minute stays in the state. With it, one watermark on the trade minute
    bounds both: copies and minutes further than ``horizon`` behind the
    latest trade seen leave the state, and trades arriving that late are
    dropped.
    """
    timed = trades.where(F.col("ticker").isNotNull()).withColumn("ts", parse_wire_time("time"))
    timed = timed.where(F.col("ts").isNotNull()).withColumn("minute", minute_start("ts"))
    if horizon is None:
        rows = timed.dropDuplicates(TRADE_FIELDS)
        keys = ["ticker", "minute"]
    else:
        watermarked = timed.withColumn("_event_minute", event_instant("minute")).withWatermark(
            "_event_minute", horizon
        )
        rows = watermarked.dropDuplicatesWithinWatermark(TRADE_FIELDS)
        keys = ["ticker", "minute", "_event_minute"]
    bars = rows.groupBy(*keys).agg(*minute_aggs())
    return bars.select("ticker", "minute", "open", "high", "low", "close", "volume", "trades")


def live_investor_flow(trades: DataFrame, dedup_horizon: str | None = None) -> DataFrame:
    """Trade count and volume per ticker, side and segment, updated live."""
    rows = distinct_trade_stream(trades, dedup_horizon)
    return rows.groupBy("ticker", "orderType", "investorType").agg(*flow_aggs())


def live_ticker_metrics(bars: DataFrame) -> DataFrame:
    """The metrics row per key, updated as bar records arrive.

    The same single aggregate as the batch job, kept in streaming state:
    one buffer per key, whatever the number of bars.
    """
    keyed = keyed_bars(bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull()))
    summary = keyed.groupBy(*KEY).agg(*extremes_aggs(), *first_aggs(), *end_aggs())
    return with_ratios(summary).select(*METRIC_COLUMNS)


def current_bars(messages: DataFrame) -> DataFrame:
    """One bar per ticker and time from a stream of bar messages, a later crawl's replacing an earlier one.

    The message with the latest timestamp counts, then the highest partition and offset, then the last
    place in its array. The bar counts as a whole, so neither the order in which messages are read
    nor reading one twice changes the result. The state holds one entry per bar.
    """
    placed = messages.select(
        "timestamp", "partition", "offset", F.posexplode(decode_records("value", BAR_RECORD)).alias("place", "r")
    )
    bar = [*(f"r.{name}" for name in ("open", "high", "low", "close", "volume")), F.col("r.companyType").alias("company_type")]
    rows = placed.select(
        F.col("r.ticker").alias("ticker"),
        parse_wire_time("r.time").alias("ts"),
        F.struct(*bar).alias("bar"),
        F.struct("timestamp", "partition", "offset", "place").alias("crawl"),
    ).where(F.col("ticker").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("ticker", "ts").agg(F.max_by("bar", "crawl").alias("bar")).select("ticker", "ts", "bar.*")


def _start(updates: DataFrame, changelog_dir: str, checkpoint_dir: str, available_now: bool, processing_time):
    return start_changelog(
        updates, changelog_dir, checkpoint_dir, available_now=available_now, processing_time=processing_time
    )


def start_live_minute_bars(
    spark,
    topic,
    changelog_dir: str,
    checkpoint_dir: str,
    horizon: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Keep minute bars current from the trade topic in a changelog folder.

    Read the current bars with ``sinks.changelog.current_view(spark,
    changelog_dir, ["ticker", "minute"])``.
    """
    updates = live_minute_bars(trade_rows(spark, topic, checkpoint_dir), horizon)
    return _start(updates, changelog_dir, checkpoint_dir, available_now, processing_time)


def start_live_investor_flow(
    spark,
    topic,
    changelog_dir: str,
    checkpoint_dir: str,
    dedup_horizon: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Keep investor flow current from the trade topic in a changelog folder."""
    updates = live_investor_flow(trade_rows(spark, topic, checkpoint_dir), dedup_horizon)
    return _start(updates, changelog_dir, checkpoint_dir, available_now, processing_time)


def start_live_ticker_metrics(
    spark,
    topic,
    changelog_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Keep ticker metrics current from the bar topic in a changelog folder."""
    updates = live_ticker_metrics(bar_rows(spark, topic, checkpoint_dir))
    return _start(updates, changelog_dir, checkpoint_dir, available_now, processing_time)


def start_current_bars(
    spark,
    topic,
    changelog_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
):
    """Keep one valid bar per ticker and time from the bar topic in a changelog folder.

    Read them with ``sinks.changelog.current_view(spark, changelog_dir, ["ticker", "ts"])``.
    """
    updates = current_bars(read_topic(spark, topic, checkpoint_dir))
    return _start(updates, changelog_dir, checkpoint_dir, available_now, processing_time)
