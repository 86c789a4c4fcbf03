"""Batch reports over a folder of tables.

Each function takes a session and the folder holding the tables as
``<name>.parquet`` and returns a lazy DataFrame; nothing runs until the
caller acts on it. Reports read only the columns they use, and their filters
reach the Parquet scan.

Tables: ``bar_archive`` (minute bars as archived), ``trade_log`` (the trade
index), ``bar_messages`` and ``tick_messages`` (topic records), ``listings``
(company profiles), ``watchlists`` and ``metrics_snapshot`` (the keyed
metrics store).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.timefmt import parse_wire_time, render_wire_time
from tickvault.operators import (
    closes,
    feeds,
    forecast,
    indicators,
    messages,
    metrics,
    model,
    moments,
    pages,
    peers,
    profiles,
    quality,
    selection,
    trades,
)
from tickvault.schemas import BAR_RECORD, TRADE_RECORD
from tickvault.session import checkpointed, read_table

# Default report parameters: the as-of date of the weekly reports and the
# watchlist of the universe reports.
REPORT_AS_OF = dt.date(2024, 10, 30)
REPORT_WATCHLIST = "LARGECAP"


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bar_archive")


def _trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_log")


# Metrics -------------------------------------------------------------------


def ticker_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics row per ticker and company type over the whole archive."""
    return metrics.ticker_metrics(_bars(spark, tables_dir))


def first_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest bar time and its open per key, null keys kept."""
    return metrics.first_open(_bars(spark, tables_dir))


def end_open(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest bar time and its open per key, null keys kept."""
    return metrics.end_open(_bars(spark, tables_dir))


def volume_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total volume, highest high and lowest low per key, null keys kept."""
    return metrics.volume_extremes(_bars(spark, tables_dir))


def join_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three per-key summaries joined; keys with a null part drop out."""
    bars = _bars(spark, tables_dir)
    return metrics.join_summaries(
        metrics.volume_extremes(bars), metrics.first_open(bars), metrics.end_open(bars)
    )


def growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth recomputed from the stored first and last opens."""
    snapshot = read_table(spark, tables_dir, "metrics_snapshot")
    return metrics.ratios_of_snapshot(snapshot).select("ticker", "company_type", "growth")


def price_range_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price range percent recomputed from the stored extremes and first open."""
    snapshot = read_table(spark, tables_dir, "metrics_snapshot")
    return metrics.ratios_of_snapshot(snapshot).select("ticker", "company_type", "price_range_percent")


def select_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metrics in the search index's shape (``companyType``)."""
    return metrics.index_view(read_table(spark, tables_dir, "metrics_snapshot"))


def metrics_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the first 35 metrics rows in key order."""
    return metrics.show_metrics_preview(ticker_metrics(spark, tables_dir), 35)


def top_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the highest growth over the archive."""
    return metrics.top_growth(ticker_metrics(spark, tables_dir), 10)


def company_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker count, volume and mean growth per company type."""
    return metrics.company_type_rollup(ticker_metrics(spark, tables_dir))


def weekly_metrics(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Ticker metrics over the calendar week before ``as_of``."""
    return metrics.weekly_metrics(_bars(spark, tables_dir), as_of)


def weekly_metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker metrics of every calendar week in the archive."""
    return metrics.weekly_metrics_history(_bars(spark, tables_dir))


def metrics_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh metrics against the keyed store: new, changed, unchanged or gone."""
    return metrics.metrics_changes(
        ticker_metrics(spark, tables_dir), read_table(spark, tables_dir, "metrics_snapshot")
    )


# Indicators ----------------------------------------------------------------


def daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily OHLCV bars per key and trading day."""
    return indicators.daily_bars(_bars(spark, tables_dir))


def ma_14(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day moving average of the daily close."""
    return indicators.ma_14(_bars(spark, tables_dir))


def ma_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-day moving average of the daily close."""
    return indicators.ma_30(_bars(spark, tables_dir))


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day simple-average RSI per day."""
    return indicators.rsi(_bars(spark, tables_dir))


def wilder_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day RSI with Wilder's smoothing per day."""
    return indicators.wilder_rsi(_bars(spark, tables_dir))


def ema_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """14-day exponential moving average of the daily close."""
    return indicators.ema_close(_bars(spark, tables_dir))


def vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted typical price per key over all complete bars."""
    return indicators.vwap(_bars(spark, tables_dir))


def volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard deviation of daily percent returns per key."""
    return indicators.volatility(_bars(spark, tables_dir))


def daily_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily close with moving averages and RSI."""
    return indicators.daily_indicators(_bars(spark, tables_dir))


def extended_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen-column metrics row per key."""
    return indicators.extended_metrics(_bars(spark, tables_dir))


# Selection and profiles ----------------------------------------------------


def previous_week(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_AS_OF) -> DataFrame:
    """Bars of the calendar week before ``as_of``."""
    return metrics.previous_week(_bars(spark, tables_dir), as_of)


def _members(spark: SparkSession, tables_dir: str, list_name: str, as_of: dt.date | None = None):
    return selection.watchlist_members(read_table(spark, tables_dir, "watchlists"), list_name, as_of)


def ticker_universe(
    spark: SparkSession, tables_dir: str, list_name: str = REPORT_WATCHLIST
) -> DataFrame:
    """Bars of the tickers on one watchlist."""
    return selection.ticker_universe(_bars(spark, tables_dir), _members(spark, tables_dir, list_name))


def universe_metrics(
    spark: SparkSession, tables_dir: str, list_name: str = REPORT_WATCHLIST
) -> DataFrame:
    """Ticker metrics of the tickers on one watchlist.

    The semi join runs on the metrics rows (one per key), after the
    aggregate, so the bars are never joined.
    """
    return selection.ticker_universe(
        ticker_metrics(spark, tables_dir), _members(spark, tables_dir, list_name)
    )


def latest_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile row that counts per ticker."""
    return profiles.latest_profile(read_table(spark, tables_dir, "listings"))


def enrich_company_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars stamped with their ticker's current company type."""
    return profiles.enrich_company_type(_bars(spark, tables_dir), read_table(spark, tables_dir, "listings"))


# Trades --------------------------------------------------------------------


def latest_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 latest trades per ticker."""
    return trades.latest_ticks(_trades(spark, tables_dir), 100)


def bars_from_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars per ticker from the trade index."""
    return trades.bars_from_trades(_trades(spark, tables_dir))


def investor_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade count and volume per ticker, side and investor segment."""
    return trades.investor_flow(_trades(spark, tables_dir))


def approx_trade_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile trade size per ticker and segment."""
    return trades.approx_trade_size_quantiles(_trades(spark, tables_dir))


def approx_distinct_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trades and exact rows per ticker."""
    return trades.approx_distinct_trades(_trades(spark, tables_dir))


def tick_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the trade index repeats identical rows, per ticker and day."""
    return trades.tick_replay_report(_trades(spark, tables_dir))


def normalize_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade times parsed and rendered back in the canonical wire form."""
    ts = parse_wire_time("time")
    return _trades(spark, tables_dir).select(
        F.col("time").alias("raw_time"), ts.alias("ts"), render_wire_time(ts).alias("time")
    )


# Data quality --------------------------------------------------------------


def company_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose bars carry more than one company type."""
    return quality.company_type_conflicts(_bars(spark, tables_dir))


def bar_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated and conflicting bars per ticker and day."""
    return quality.bar_replay_report(_bars(spark, tables_dir))


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay of each trade page behind its newest trade."""
    return quality.late_messages(read_table(spark, tables_dir, "tick_messages"), TRADE_RECORD)


# Messages ------------------------------------------------------------------


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar message payloads as text."""
    return messages.message_text(read_table(spark, tables_dir, "bar_messages"))


def decode_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar messages decoded into arrays of bar records."""
    return messages.decode_messages(read_table(spark, tables_dir, "bar_messages"), BAR_RECORD)


def decode_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade messages decoded into arrays of trade records."""
    return messages.decode_messages(read_table(spark, tables_dir, "tick_messages"), TRADE_RECORD)


def explode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per decoded bar record, with its message and position."""
    return messages.explode_records(decode_bars(spark, tables_dir))


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded bar records as rows of their fields (batch bar ingest)."""
    return messages.flatten_records(read_table(spark, tables_dir, "bar_messages"), BAR_RECORD)


def pack_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON array message of bars per ticker and week."""
    return messages.pack_messages(_bars(spark, tables_dir))


def weekly_bar_messages(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = REPORT_AS_OF,
    list_name: str = REPORT_WATCHLIST,
) -> DataFrame:
    """Last week's bar messages for a watchlist, stamped with current company types.

    The watchlist is applied as of ``as_of`` (entries added by then and not
    yet removed); bars are cut to the week before it, then each bar takes its
    ticker's current profile type and each ticker's bars become one message.
    """
    members = _members(spark, tables_dir, list_name, as_of)
    week = metrics.previous_week(_bars(spark, tables_dir), as_of)
    chosen = selection.ticker_universe(week, members)
    stamped = profiles.enrich_company_type(chosen, read_table(spark, tables_dir, "listings"))
    return messages.pack_ticker_messages(stamped)


# Model ---------------------------------------------------------------------


def investor_type_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the investor-segment classifier and report its hold-out scores."""
    features = checkpointed(model.trade_features(_trades(spark, tables_dir)))
    fitted = model.train_investor_model(features)
    return model.held_out_report(fitted, features)


# Further reports -----------------------------------------------------------


def industry_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker metrics rolled up by the industry of the current profile."""
    latest = profiles.latest_profile(read_table(spark, tables_dir, "listings"))
    return metrics.industry_rollup(ticker_metrics(spark, tables_dir), latest)


def daily_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume-weighted typical price per key and trading day."""
    return indicators.daily_vwap(_bars(spark, tables_dir))


def intraday_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean share of daily volume per ticker and minute of the session."""
    return indicators.intraday_volume_profile(_bars(spark, tables_dir))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session minutes with and without a bar, per ticker and trading day."""
    return quality.gap_report(_bars(spark, tables_dir))


def current_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker metrics over the archive and the trades made after it ends."""
    latest = profiles.latest_profile(read_table(spark, tables_dir, "listings"))
    return metrics.continued_metrics(_bars(spark, tables_dir), bars_from_trades(spark, tables_dir), latest)


def risk_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worst day, deepest fall from a peak and market sensitivity per ticker."""
    return closes.risk_report(_bars(spark, tables_dir))


def crossover_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth per ticker of following its moving averages, and of holding it throughout."""
    return closes.crossover_backtest(_bars(spark, tables_dir))


def basket_index(spark: SparkSession, tables_dir: str, list_name: str = REPORT_WATCHLIST) -> DataFrame:
    """Daily capitalisation-weighted index of a watchlist."""
    listings, lists = (read_table(spark, tables_dir, name) for name in ("listings", "watchlists"))
    return closes.basket_index(_bars(spark, tables_dir), listings, lists, list_name)


def trade_tape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actual trades behind the overlapping pages of the trade topic."""
    return pages.trade_tape(read_table(spark, tables_dir, "tick_messages"))


def lost_trades_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which trades may be lost, as successive pages did not overlap."""
    return pages.lost_trades(read_table(spark, tables_dir, "tick_messages"))


def next_close_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each ticker's next daily close, with its error on held-out days."""
    return forecast.next_close_forecast(_bars(spark, tables_dir), _trades(spark, tables_dir))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the archived bars agree with the trades received for the same minutes."""
    return feeds.reconcile_feeds(_bars(spark, tables_dir), _trades(spark, tables_dir))


def price_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far prices move after trades of each investor segment and side."""
    return feeds.price_impact(_trades(spark, tables_dir))


def restated_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of every weekly metrics run beside what they are with later bars."""
    return feeds.restated_metrics(read_table(spark, tables_dir, "bar_messages"))


def ticker_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tickers whose daily returns move most closely with each ticker's own."""
    return peers.ticker_peers(_bars(spark, tables_dir))


def trades_with_last_bar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade's price against the close of the last minute bar known when it was made."""
    return moments.trades_with_last_bar(_trades(spark, tables_dir), _bars(spark, tables_dir))


def trading_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of five or more trades in a ticker without a pause of over a minute."""
    return moments.trading_bursts(_trades(spark, tables_dir))
