"""Closes, trade pages and archive repair on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.rows import bar, bars_df, daily_closes, trade, trades_df
from tickvault.operators import closes, feeds, pages
from tickvault.operators.forecast import next_close_forecast
from tickvault.plans.maintenance import backfill_archive
from tickvault.schemas import BAR_FIELDS, MESSAGE, TRADE_FIELDS
from tickvault.sources import read_archive
from tickvault.sources.topics import bar_topic
from tickvault.streaming.ingest import start_bar_ingest


def messages_df(spark, values):
    """One message per value, which is a list of records or a single one."""
    stamp = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(b"AAA", json.dumps(v).encode(), "topic", 0, i, stamp, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def trades_at(*times):
    return [dict(zip(TRADE_FIELDS, trade("AAA", f"2024-01-02 {time}"))) for time in times]


def test_identical_trades_of_one_page_stay_apart(spark):
    twice, again = trades_at("10:00:00", "10:00:00"), trades_at("10:00:00", "10:00:05")
    tape = pages.trade_tape(messages_df(spark, [twice, again, again])).collect()
    assert sorted((r["time"][-8:], r["trade_no"]) for r in tape) == [("10:00:00", 1), ("10:00:00", 2), ("10:00:05", 1)]


def test_gap_between_pages_that_do_not_overlap(spark):
    full = [trades_at("10:00:00", "10:01:00"), trades_at("10:01:00", "10:02:00"), trades_at("10:03:00", "10:04:00")]
    found = lambda values: [
        (str(r["gap_from"])[-8:], str(r["gap_to"])[-8:])
        for r in pages.lost_trades(messages_df(spark, values), page_size=2).collect()
    ]
    assert found(full) == [("10:02:00", "10:03:00")]
    # A page that isn't full left nothing of its day out; a single trade is no page.
    assert found([*full, trades_at("10:03:30")]) == []
    assert found([*full, trades_at("10:02:30")[0]]) == [("10:02:00", "10:03:00")]


def test_feeds_agree_where_both_have_the_minute(spark):
    day = "2024-01-02"
    bars = [
        bar(f"{day} 10:00:00", 1, 12, 8, 1, 100),
        bar(f"{day} 10:00:00", 1, 12, 8, 1, 100),  # a copy
        bar(f"{day} 10:00:30", 1, 11, 9, 1, 150),  # the same minute again
        bar(f"{day} 10:01:00", 1, None, None, 1, None),
        bar(f"{day} 10:02:00", 1, 12, None, 1, 10),
        bar(f"{day} 10:05:00", 1, 1, 1, 1, 1),
        bar("2024-01-03 10:00:00", 1, 1, 1, 1, 1),
        bar(f"{day} 10:00:00", 1, 1, 1, 1, 1, ticker=None),
        bar("no time", 1, 1, 1, 1, 1),
    ]
    trades = [
        *[trade("AAA", f"{day} 10:00:05", volume=20, price=10.0)] * 2,  # one trade and a copy
        trade("AAA", f"{day} 10:00:05", volume=20, price=7.0),
        trade("AAA", f"{day} 10:01:05", volume=None, price=99.0),
        trade("AAA", f"{day} 10:02:05", volume=5, price=None),
        trade("AAA", f"{day} 10:02:06", volume=6, price=13.0),
        trade("AAA", f"{day} 10:09:00", volume=1000),
        trade("BBB", f"{day} 10:00:00"),
        trade(None, f"{day} 10:00:00"),
        trade("AAA", None),
    ]
    found = lambda bars, trades: sorted(
        (r["ticker"], r["day"].day, *r[2:]) for r in feeds.reconcile_feeds(bars_df(spark, bars), trades_df(spark, trades)).collect()
    )
    only_bars, only_trades = ("AAA", 3, 1, 0, 0, 0, None, None), ("BBB", 2, 0, 1, 0, 0, None, None)
    assert found(bars, trades) == [("AAA", 2, 4, 4, 3, 2, 160, 51), only_bars, only_trades]
    assert found([], trades[-3:]) == [only_trades]
    assert found(bars[6:], []) == [only_bars]


def test_fall_from_the_peak_and_worst_day(spark):
    row = closes.risk_report(daily_closes(spark, [100, 200, 150, 180])).first()
    assert (row["days"], row["worst_return"], row["max_drawdown"]) == (4, -25.0, 25.0)
    assert row["beta"] == pytest.approx(1.0)  # the only ticker is the market
    lone = closes.risk_report(daily_closes(spark, [100])).first()
    assert (lone["worst_return"], lone["max_drawdown"], lone["beta"]) == (None, 0.0, None)


def test_rule_holds_only_above_the_long_average(spark):
    row = closes.crossover_backtest(daily_closes(spark, [100] * 30 + [110, 121])).first()
    # Equal averages on day 30 aren't above each other; on day 31 the short one is higher.
    assert (row["days"], row["days_held"]) == (32, 1)
    assert row["rule_growth"] == pytest.approx(10) and row["hold_growth"] == pytest.approx(21)
    early = closes.crossover_backtest(daily_closes(spark, [100] * 30)).first()
    assert (early["days_held"], early["rule_growth"], early["hold_growth"]) == (0, None, None)


def test_close_is_that_of_the_last_bar_with_a_price(spark):
    largest = 2**63 - 1
    rows = [
        bar("1600-01-03 10:00:00", 1, 1, 1, 5, 1),
        bar("1600-01-03 11:00:00", 1, 1, 1, 7, 1),
        bar("1600-01-03 11:00:00", 1, 1, 1, largest, 1),
        bar("1600-01-03 12:00:00", 1, 1, 1, 0, 1),
        bar("no time", 1, 1, 1, 9, 1),
    ]
    assert [r["close"] for r in closes.daily_closes(bars_df(spark, rows)).collect()] == [largest]


def test_backfill_adds_what_a_streamed_archive_lacks_once(spark, scratch):
    record = lambda minute, **other: dict(zip(BAR_FIELDS, bar(f"2024-01-02 10:{minute}:00", 1, 2, 1, 2, 5))) | other
    ingested = messages_df(spark, [[record("00"), record("00")]])
    ingested.write.parquet(f"{scratch}/topic")
    archive = f"{scratch}/archive"
    topic = bar_topic("folder", f"{scratch}/topic", "bars", "earliest")
    start_bar_ingest(spark, topic, archive, f"{scratch}/checkpoint", available_now=True).awaitTermination()

    everything = messages_df(spark, [[record("00")], [record("01"), record("00", volume=None)], [record("01")]])
    added = backfill_archive(spark, everything, archive)
    assert sorted((r["time"][-5:], r["volume"]) for r in added.collect()) == [("00:00", None), ("01:00", 5)]
    assert read_archive(spark, archive).count() == 4
    assert backfill_archive(spark, everything, archive).count() == 0
    assert read_archive(spark, archive).count() == 4


def test_forecast_learns_a_daily_swing(spark):
    swing = daily_closes(spark, [100 + 10 * (i % 2) for i in range(60)])
    no_trades = trades_df(spark, [])
    row = next_close_forecast(swing, no_trades).first()
    assert row["close"] == 110 and row["forecast"] < 105
    assert row["forecast_error"] < row["no_change_error"] / 2
    assert next_close_forecast(daily_closes(spark, [100] * 13), no_trades).count() == 0
    only = next_close_forecast(daily_closes(spark, [100] * 14), no_trades).first()
    assert (only["forecast"], only["tested_days"], only["forecast_error"]) == (100.0, 0, None)
