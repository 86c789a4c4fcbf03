"""Inputs and restarts that jobs must survive: far dates, text that is no JSON, late messages."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tickvault.functions.codec import decode_records
from tickvault.functions.timefmt import parse_wire_time
from tickvault.operators.indicators import daily_bars, vwap
from tickvault.operators.metrics import ticker_metrics
from tickvault.plans.maintenance import compact_archive, load_serving_table
from tickvault.schemas import BAR_RECORD, MESSAGE, TRADE_RECORD
from tickvault.sinks.changelog import current_view, fold_changelog, known_rows, start_changelog
from tickvault.sinks.files import read_index
from tickvault.sinks.keyed_store import KeyViolation
from tickvault.sources.topics import bar_topic, read_topic, trade_topic
from tickvault.streaming.ingest import (
    SinkFailure,
    TickIngestTargets,
    await_all,
    start_bar_ingest,
    start_concurrent_ingest,
    start_tick_ingest,
)

BARS = "time string, open long, high long, low long, close long, volume long, ticker string, companyType string"


def add_messages(spark, folder, offsets, record):
    """Append one made-up message per offset, each holding one record."""
    rows = [(b"AAA", json.dumps([record | {"volume": o}]).encode(), "t", 0, o, None, 0) for o in offsets]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_far_dates_pass_through_bar_reports(spark):
    rows = [(f"{year}-01-01 09:15:00", year, 9, 1, 5, 1, "AAA", "CT") for year in (1600, 2024, 9999)]
    bars = spark.createDataFrame(rows, BARS)
    (row,) = ticker_metrics(bars).collect()
    assert (row["first_open_value"], row["end_open_value"]) == (1600, 9999)
    assert daily_bars(bars).count() == 3


def test_vwap_near_the_largest_long(spark):
    top = 2**63 - 1
    bars = spark.createDataFrame([("2024-01-01 09:15:00", top, top, top, top, top, "AAA", "CT")] * 2, BARS)
    assert vwap(bars).first()["vwap"] == pytest.approx(top)


def test_time_text_ending_in_a_newline_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01 09:15:00\n",), ("2024-01-01 09:15:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_wire_time("t")).collect()] == [True, False]


@pytest.mark.parametrize(
    "text",
    [
        '[{"time":"a"}] xyz',
        '{"time":"a"}{"time":"b"}',
        '{"time":"a"}}',
        "[{'time':'a'}]",
        '[{"volume":NaN}]',
        '[{"time":"a"}],"x":1',
        '{"time":"a"},{"time":"b"}]',
    ],
)
def test_text_that_is_not_json_gives_no_records(spark, text):
    assert spark.range(1).select(decode_records(F.lit(text), BAR_RECORD)).first()[0] is None


def test_quoted_nan_is_no_price(spark):
    (record,) = spark.range(1).select(decode_records(F.lit('{"averagePrice":"NaN"}'), TRADE_RECORD)).first()[0]
    assert record["averagePrice"] is None


def test_restart_reads_what_arrived_while_down(spark, scratch):
    topic, archive, checkpoint = (f"{scratch}/{name}" for name in ("topic", "archive", "checkpoint"))
    add_messages(spark, topic, [0, 1], {"time": "2024-01-01 09:15:00", "ticker": "AAA"})
    run = lambda: start_bar_ingest(spark, bar_topic("folder", topic), archive, checkpoint, available_now=True)
    run().awaitTermination()
    add_messages(spark, topic, [2, 3, 4], {"time": "2024-01-01 09:16:00", "ticker": "AAA"})
    run().awaitTermination()
    run().awaitTermination()
    assert sorted(r["volume"] for r in spark.read.json(archive).collect()) == [2, 3, 4]


def test_ingests_with_own_checkpoints_share_an_index(spark, scratch):
    topic, index = f"{scratch}/topic", f"{scratch}/index"
    add_messages(spark, topic, [0, 1, 2], {"ticker": "AAA"})
    for number in range(2):
        targets = TickIngestTargets(index, f"{scratch}/checkpoint-{number}")
        await_all(start_tick_ingest(spark, trade_topic("folder", topic, starting_offsets="earliest"), targets, available_now=True))
    assert read_index(spark, index, TRADE_RECORD).count() == 6


def test_changelog_goes_on_after_a_new_checkpoint(spark, scratch):
    source, log = f"{scratch}/source", f"{scratch}/log"
    for number, value in enumerate(["old", "old", "new"]):
        spark.createDataFrame([("k", value)], "key string, value string").write.mode("overwrite").parquet(f"{source}-{number}")
        rows = spark.readStream.schema("key string, value string").parquet(f"{source}-{number}")
        start_changelog(rows, log, f"{scratch}/checkpoint-{number}", available_now=True).awaitTermination()
    assert [r["value"] for r in current_view(spark, log, ["key"]).collect()] == ["new"]


def test_folding_a_changelog_keeps_its_current_view(spark, scratch):
    log, source = f"{scratch}/log", f"{scratch}/source"
    view = lambda: sorted((r["key"] or "", r["value"]) for r in current_view(spark, log, ["key"]).collect())

    def change(*rows):
        spark.createDataFrame(rows, "key string, value int").coalesce(1).write.mode("append").parquet(source)
        updates = spark.readStream.schema("key string, value int").parquet(source)
        start_changelog(updates, log, f"{scratch}/checkpoint", available_now=True).awaitTermination()

    change(("a", 1), ("b", 1), (None, 1))
    fold_changelog(spark, log, ["key"])  # the only batch may still be being written
    assert known_rows(spark, log).count() == 3
    change(("a", 2))
    change(("a", 3), ("c", 3))
    expected = [("", 1), ("a", 3), ("b", 1), ("c", 3)]
    assert view() == expected
    for _ in range(2):
        fold_changelog(spark, log, ["key"])
        assert view() == expected
        assert known_rows(spark, log).count() == 5  # three keys from the snapshot, two rows of the newest batch
    change(("b", 4), (None, 4))
    assert view() == [("", 4), ("a", 3), ("b", 4), ("c", 3)]


def test_a_stream_that_cannot_start_leaves_the_other_reachable(spark, scratch):
    topic = f"{scratch}/topic"
    add_messages(spark, f"{scratch}/before", [0, 1, 2], {"ticker": "AAA"})
    read_topic(spark, trade_topic("folder", f"{scratch}/before"), f"{scratch}/trades")
    add_messages(spark, topic, [0, 2], {"ticker": "AAA"})  # offset 1 is lost since, which only trades mind
    bars, trades = bar_topic("folder", topic), trade_topic("folder", topic)
    targets = TickIngestTargets(f"{scratch}/index", f"{scratch}/trades")
    with pytest.raises(SinkFailure) as failure:
        start_concurrent_ingest(spark, bars, f"{scratch}/archive", f"{scratch}/bars", trades, targets)
    (running,) = failure.value.running
    assert running.isActive
    running.stop()


def test_serving_table_holds_one_row_per_key(spark, scratch):
    columns = (
        "ticker, company_type, total_volume, max_high, min_low, first_time, first_open_value, "
        "end_time, end_open_value, price_range_percent, growth"
    ).split(", ")
    rows = lambda *volumes: spark.createDataFrame(
        [("AAA", "CT", v, 2, 1, "2024-01-01 09:15:00", 1, "2024-01-01 09:16:00", 2, 100.0, 100.0) for v in volumes], columns
    )
    name = "serving_" + scratch[-12:]
    try:
        load_serving_table(spark, rows(1), name, f"{scratch}/table")
        assert [r["total_volume"] for r in load_serving_table(spark, rows(7), name, f"{scratch}/table").collect()] == [7]
        with pytest.raises(KeyViolation):
            load_serving_table(spark, rows(8, 9), name, f"{scratch}/table")
        assert [r["total_volume"] for r in spark.table(name).collect()] == [7]
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_compaction_writes_few_files_for_quiet_days(spark, scratch):
    rows = [(f"2024-01-{day:02d} 09:15:00", 1, 1, 1, 1, 1, f"T{n}", "CT") for day in range(1, 11) for n in range(40)]
    compact_archive(spark.createDataFrame(rows, BARS).repartition(16), f"{scratch}/dated")
    dated = spark.read.parquet(f"{scratch}/dated")
    assert dated.count() == 400
    assert dated.select(F.input_file_name()).distinct().count() == 10
