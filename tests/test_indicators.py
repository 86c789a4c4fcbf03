"""Daily bars and indicators on hand-built closes, against brute force."""

from __future__ import annotations

import math
import statistics

import pytest

from tests.rows import bar, bars_df, daily_closes
from tickvault.operators import indicators


def by_day(df, column):
    return [r[column] for r in df.orderBy("day").collect()]


def test_moving_average_warm_up(spark):
    values = by_day(indicators.ma_14(daily_closes(spark, list(range(1, 15)))), "ma_14")
    assert values[:13] == [None] * 13
    assert values[13] == 7.5


@pytest.mark.parametrize(
    "closes, expected",
    [(list(range(100, 115)), 100.0), (list(range(115, 100, -1)), 0.0), ([50] * 15, 50.0)],
)
def test_simple_rsi_extremes(spark, closes, expected):
    values = by_day(indicators.rsi(daily_closes(spark, closes)), "rsi")
    assert values[:14] == [None] * 14
    assert values[14] == expected


def test_daily_bar_takes_first_open_and_last_close(spark):
    rows = [
        bar("2024-01-02 09:15:00", 10, 12, 9, 11, 100),
        bar("2024-01-02 14:45:00", 11, 15, 11, 14, 50),
        bar("2024-01-02 11:00:00", 13, 13, 8, 12, 25),
    ]
    day = indicators.daily_bars(bars_df(spark, rows)).collect()[0]
    assert (day.open, day.high, day.low, day.close, day.volume, day.bars) == (10, 15, 8, 14, 175, 3)


def brute_wilder(closes, n=14):
    out = [None] * len(closes)
    changes = [None] + [
        None if a is None or b is None else b - a for a, b in zip(closes, closes[1:])
    ]
    gains = [0.0 if c is None else max(c, 0.0) for c in changes]
    losses = [0.0 if c is None else max(-c, 0.0) for c in changes]
    if len(closes) <= n:
        return out
    ag = sum(gains[1 : n + 1]) / n
    al = sum(losses[1 : n + 1]) / n
    for i in range(n, len(closes)):
        if i > n:
            ag = (ag * (n - 1) + gains[i]) / n
            al = (al * (n - 1) + losses[i]) / n
        out[i] = 50.0 if ag + al == 0 else 100.0 * ag / (ag + al)
    return out


def brute_ema(closes, n=14):
    a = 2 / (n + 1)
    out, cur = [], None
    for c in closes:
        if c is not None:
            cur = c if cur is None else a * c + (1 - a) * cur
        out.append(cur)
    return out


CLOSES = [100, 102, 101, 105, 103, 103, 99, 98, 104, 110, 111, 107, 108, 112, 115, 113, 118, 117, 116, 120]


def test_wilder_rsi_matches_brute_force(spark):
    got = by_day(indicators.wilder_rsi(daily_closes(spark, CLOSES)), "rsi")
    want = brute_wilder([float(c) for c in CLOSES])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-12)


def test_ema_matches_brute_force(spark):
    got = by_day(indicators.ema_close(daily_closes(spark, CLOSES)), "ema")
    want = brute_ema([float(c) for c in CLOSES])
    for g, w in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-12)


def test_vwap_sums_exactly_beyond_long_range(spark):
    huge = 3_000_000_000_000_000
    rows = [bar("2024-01-02 10:00:00", 5, 6, 4, 5, huge), bar("2024-01-02 10:01:00", 5, 9, 3, 6, huge)]
    row = indicators.vwap(bars_df(spark, rows)).collect()[0]
    assert math.isclose(row.vwap, (15 + 18) / 6)


def test_vwap_null_at_zero_volume(spark):
    rows = [bar("2024-01-02 10:00:00", 5, 6, 4, 5, 0)]
    assert indicators.vwap(bars_df(spark, rows)).collect()[0].vwap is None


def test_volatility_is_sample_std_of_daily_returns(spark):
    closes = [100, 110, 99, 99]
    row = indicators.volatility(daily_closes(spark, closes)).collect()[0]
    returns = [100 * (b / a - 1) for a, b in zip(closes, closes[1:])]
    assert math.isclose(row.volatility, statistics.stdev(returns))


def test_extended_metrics_takes_last_day_indicators(spark):
    closes = list(range(100, 131))
    df = daily_closes(spark, closes)
    row = indicators.extended_metrics(df).collect()[0]
    last = indicators.daily_indicators(df).orderBy("day").collect()[-1]
    assert (row.ma_14, row.ma_30, row.rsi) == (last.ma_14, last.ma_30, last.rsi)
    assert row.rsi == 100.0 and row.ma_30 == sum(closes[-30:]) / 30


def test_rsi_of_closes_near_the_64_bit_limit(spark):
    # Made-up closes: their changes alone exceed 64 bits.
    closes = [9 * 10**18 * (-1) ** day for day in range(16)]
    found = [r.rsi for r in indicators.rsi(daily_closes(spark, closes)).orderBy("day").collect()]
    assert found[:14] == [None] * 14 and found[14:] == pytest.approx([50.0, 50.0])
