"""Working off a backlog in batches, and alerts raised from the trade topic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import bar, bars_df, trade, trades_df
from tickvault.operators.feeds import price_impact
from tickvault.schemas import MESSAGE, TRADE_RECORD
from tickvault.session import fresh_dir
from tickvault.sinks.files import read_index
from tickvault.sources.archive import read_archive
from tickvault.sources.topics import TopicSpec
from tickvault.sinks.changelog import current_view
from tickvault.streaming.alerts import start_silence_alerts, usual_minute_volume, volume_spikes
from tickvault.streaming.backlog import BacklogTargets, in_batches, ingest_backlog


def add_messages(spark, folder, values, first_offset):
    """One file of messages, so one batch."""
    rows = [(b"K", value.encode(), folder[-4:], 0, first_offset + i, None, 0) for i, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_backlog_goes_to_archive_and_index_and_continues_after_a_restart(spark):
    bars, trades = fresh_dir(spark, "bars"), fresh_dir(spark, "trades")
    specs = [TopicSpec("folder", folder, name) for folder, name in ((bars, "bars"), (trades, "trades"))]
    targets = BacklogTargets(*(fresh_dir(spark, "backlog") for _ in range(3)))
    add_messages(spark, bars, ['[{"open":1},{"open":2}]', "broken"], 0)
    add_messages(spark, trades, ['{"volume":5}'], 0)
    spark.createDataFrame([], "open long").write.json(targets.archive_dir)
    taken = lambda: sorted((r["offset"], r["batch"], r["records"]) for r in ingest_backlog(spark, *specs, targets, 2).collect())
    assert taken() == [(0, 0, 1), (0, 0, 2), (1, 0, 0)]
    add_messages(spark, bars, ["[]", '[{"open":3}]'], 2)
    for _ in range(2):  # a run without new messages changes nothing
        assert taken() == [(0, 0, 1), (0, 0, 2), (1, 0, 0), (2, 1, 0), (3, 1, 1)]
    assert sorted(r["open"] for r in read_archive(spark, targets.archive_dir).collect()) == [1, 2, 3]
    assert [r["volume"] for r in read_index(spark, targets.index_dir, TRADE_RECORD).collect()] == [5]


def test_a_broker_bounds_batches_by_messages():
    topic = in_batches(TopicSpec("kafka", "broker:9092", "bars", options={"kafka.security.protocol": "SSL"}), 500)
    assert topic.starting_offsets == "earliest"
    assert topic.options == {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "500"}


def test_alert_names_the_second_that_reached_the_volume(spark):
    usual = usual_minute_volume(bars_df(spark, [bar("2024-11-04 09:15:00", 1, 1, 1, 1, v) for v in (10, 30, 30, 0)]))
    seconds = [(1, 40), (7, 59), (7, 1), (7, 1), (9, 5)]  # the copy of a trade counts once
    rows = [trade("AAA", f"2024-11-05 10:00:{s:02d}", volume=v) for s, v in seconds] + [trade("AAA", "2024-11-05 10:01:00", volume=99)]
    (alert,) = volume_spikes(trades_df(spark, rows), usual).collect()
    assert (alert.volume, alert.usual_volume) == (105, 20.0)
    assert alert.alert_time == dt.datetime(2024, 11, 5, 10, 0, 7)


def test_price_after_a_trade_is_that_of_the_latest_second(spark):
    rows = [
        trade("AAA", "2024-11-05 10:00:00", price=100.0),
        trade("AAA", "2024-11-05 10:00:30", price=110.0, side="Sell Down"),
        trade("AAA", "2024-11-05 10:00:30", price=130.0, side="Sell Down"),
        trade("AAA", "2024-11-05 10:02:00", price=60.0, side="Other"),
    ]
    found = {(r.minutes, r.orderType): (r.trades, r.mean_move) for r in price_impact(trades_df(spark, rows)).collect()}
    assert found.keys() == {(1, "Buy Up"), (1, "Sell Down")}
    assert found[1, "Buy Up"] == (1, pytest.approx(20.0))
    assert found[1, "Sell Down"] == (2, pytest.approx(((120 / 110 - 1) + (120 / 130 - 1)) * 50))


def test_silence_is_reported_while_it_lasts_and_again_when_it_ends(spark):
    folder, log, ck = (fresh_dir(spark, part) for part in ("topic", "log", "ck"))
    topic = TopicSpec("folder", folder, "trades", starting_offsets="earliest")
    offsets = iter(range(100))

    def after(*messages):
        """The alerts after some more messages, given by ticker and exchange time in November 2024."""
        instant = lambda text: dt.datetime.strptime(f"2024-11-{text}+0700", "%Y-%m-%d %H:%M:%S%z")
        rows = [(ticker and ticker.encode(), None, "t", 0, next(offsets), instant(text), 0) for ticker, text in messages]
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)
        start_silence_alerts(spark, topic, log, ck, available_now=True).awaitTermination()
        utc = lambda c: F.date_format(F.from_utc_timestamp(c, "+07:00"), "dd HH:mm:ss").alias(c)
        found = current_view(spark, log, ["ticker", "last_message"]).select("ticker", *map(utc, ("last_message", "alert_time", "resumed_at")))
        return sorted(tuple(r) for r in found.collect())

    # Tuesday the 5th. A's silence spans the midday break; B's next message comes just in time.
    first = ("A", "05 11:29:00", "05 13:03:00", None)
    assert after(("A", "05 11:29:00"), ("B", "05 10:00:00"), ("B", "05 10:04:00"), (None, "05 11:29:30"), ("B", "05 13:02:59")) == [
        ("B", "05 10:04:00", "05 10:08:00", "05 13:02:59")
    ]
    assert first in after(("B", "05 13:03:01"))
    # Nothing is due after 14:26, nor on the weekend that begins on the 9th.
    ended = after(("A", "05 14:27:00"), ("B", "05 14:28:00"), ("B", "09 10:00:00"), ("A", "11 08:00:00"), ("B", "11 09:19:00"))
    assert ended == [
        ("A", "05 11:29:00", "05 13:03:00", "05 14:27:00"),
        ("A", "11 08:00:00", "11 09:19:00", None),
        ("B", "05 10:04:00", "05 10:08:00", "05 13:02:59"),
        ("B", "05 13:03:01", "05 13:07:01", "05 14:28:00"),
    ]
