"""Small hand-built inputs for the operator tests."""

from __future__ import annotations

from tickvault.schemas import BAR_RECORD, TRADE_RECORD


def bar(time, o, h, low, c, v, ticker="AAA", ctype="CT"):
    return (time, o, h, low, c, v, ticker, ctype)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_RECORD)


def trade(ticker, time, side="Buy Up", segment="SHEEP", volume=100, price=10.0, orders=1, change=0.0):
    return (ticker, time, side, segment, volume, price, orders, change)


def trades_df(spark, rows):
    return spark.createDataFrame(rows, TRADE_RECORD)


def daily_closes(spark, closes, ticker="AAA", ctype="CT", start_day=1):
    """One bar per day of January 2024 (and on), with the given closes."""
    import datetime as dt

    rows = []
    day0 = dt.date(2024, 1, 1)
    for i, c in enumerate(closes):
        day = day0 + dt.timedelta(days=i + start_day - 1)
        rows.append(bar(f"{day.isoformat()} 10:00:00", c, c, c, c, 100, ticker, ctype))
    return bars_df(spark, rows)
