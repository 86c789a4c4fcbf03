"""Peers of tickers, and trades in the order of time, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.rows import bar, bars_df, daily_closes, trade, trades_df
from tickvault.operators import moments, peers


def test_peers_equal_a_plain_search_in_any_number_of_groups(spark, monkeypatch):
    random.seed(3)
    closes = {f"T{n:02}": {d: random.randint(90, 110) for d in range(40) if random.random() < 0.9} for n in range(12)}
    closes["T12"] = closes["T03"]  # moves exactly alike
    closes["T13"] = dict.fromkeys(range(40), 100)  # never moves
    closes["T14"] = {d: d + 1 for d in range(10)}  # too few days
    day = lambda d: f"{dt.date(2024, 1, 1) + dt.timedelta(d)} 10:00:00"
    bars = bars_df(spark, [bar(day(d), c, c, c, c, 1, t) for t, days in closes.items() for d, c in days.items()])

    returns = {t: dict(zip([*days][1:], np.diff([*days.values()]) / [*days.values()][:-1])) for t, days in closes.items()}
    expected = set()
    for name, own in returns.items():
        found = []
        for peer in sorted(returns.keys() - {name, "T13", "T14"} if name not in ("T13", "T14") else ()):
            shared = sorted(own.keys() & returns[peer].keys())
            if len(shared) >= 20:
                value = np.corrcoef([own[d] for d in shared], [returns[peer][d] for d in shared])[0, 1]
                found.append((-round(value, 9), peer, len(shared)))
        expected |= {(name, rank, peer, -value, n) for rank, (value, peer, n) in enumerate(sorted(found)[:5], 1)}
    assert len(expected) == 13 * 5
    for size in (256, 4, 1):
        monkeypatch.setattr(peers, "TICKERS_PER_GROUP", size)
        rows = peers.ticker_peers(bars).collect()
        assert {(r["ticker"], r["rank"], r["peer"], round(r["correlation"], 9), r["shared_days"]) for r in rows} == expected


def test_no_peers_without_bars_or_company(spark):
    assert peers.ticker_peers(bars_df(spark, [])).count() == 0
    assert peers.ticker_peers(daily_closes(spark, range(1, 40))).count() == 0


def test_a_trade_gets_the_last_bar_that_had_ended(spark):
    bars = [bar(f"2024-01-02 {t}:00", 1, 1, 1, c, 1) for t, c in (("10:00", 20), ("10:00", 25), ("10:01", 50), ("10:02", None))]
    made = ["2024-01-02 10:00:59", "2024-01-02 10:01:00", "2024-01-02 10:09:00", "2024-01-03 09:15:00", "no time"]
    trades = trades_df(spark, [trade("AAA", t, price=50.0) for t in (*made, made[1])] + [trade("BBB", made[2]), trade(None, made[2])])
    rows = moments.trades_with_last_bar(trades, bars_df(spark, bars)).collect()
    assert sorted((r["ticker"], str(r["traded_at"])[8:], r["bar_close"], r["premium"]) for r in rows) == [
        ("AAA", "02 10:00:59", None, None),
        ("AAA", "02 10:01:00", 25, 100.0),
        ("AAA", "02 10:09:00", 50, 0.0),
        ("AAA", "03 09:15:00", None, None),
        ("BBB", "02 10:09:00", None, None),
    ]


def test_a_pause_ends_a_burst(spark):
    times = ["10:00:00", "10:00:00", "10:01:00", "10:02:01", "10:02:02"]
    rows = [trade("AAA", f"2024-01-02 {t}", "Buy Up" if i else "Sell Down", price=10.0 + i) for i, t in enumerate(times)]
    found = moments.trading_bursts(trades_df(spark, rows + rows), least_trades=3).collect()
    assert [(str(r["started"])[11:], str(r["ended"])[11:], r["trades"], r["volume"]) for r in found] == [("10:00:00", "10:01:00", 3, 300)]
    assert found[0]["buy_share"] == pytest.approx(2 / 3) and (found[0]["low"], found[0]["high"]) == (10.0, 12.0)
    assert moments.trading_bursts(trades_df(spark, [])).count() == 0
