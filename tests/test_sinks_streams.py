"""Sinks, the keyed store, ingest restarts and live aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import bar, bars_df, trade
from tickvault.operators.messages import flatten_records
from tickvault.operators.metrics import ticker_metrics
from tickvault.operators.trades import bars_from_trades, investor_flow
from tickvault.plans.publish import publish_metrics
from tickvault.schemas import BAR_RECORD, EXTENDED_METRICS, KEY, MESSAGE, TRADE_RECORD
from tickvault.session import fresh_dir
from tickvault.sinks.changelog import current_view, start_changelog
from tickvault.sinks.files import overwrite_index, start_console_sink
from tickvault.sinks.keyed_store import KeyViolation, read_store, upsert
from tickvault.sources.archive import read_archive
from tickvault.sources.topics import TopicSpec
from tickvault.streaming.ingest import SinkFailure, bar_rows, start_bar_ingest, trade_rows
from tickvault.streaming.live import live_investor_flow, live_minute_bars, live_ticker_metrics


def metrics_rows(spark, tickers, open_price):
    rows = []
    for t in tickers:
        rows += [bar("2024-11-04 09:15:00", open_price, 200, 50, 100, 10, t), bar("2024-11-05 09:15:00", 120, 130, 90, 110, 10, t)]
    return ticker_metrics(bars_df(spark, rows))


def test_second_write_upsert_versus_overwrite(spark):
    store, index = fresh_dir(spark, "store"), fresh_dir(spark, "index")
    upsert(spark, store, metrics_rows(spark, ["A", "B"], 100), KEY, EXTENDED_METRICS)
    overwrite_index(metrics_rows(spark, ["A", "B"], 100), index)
    # Give stored rows an indicator value that the metrics write must keep.
    current = read_store(spark, store, EXTENDED_METRICS).withColumn("rsi", F.lit(42.0))
    upsert(spark, store, current, KEY, EXTENDED_METRICS)
    after = upsert(spark, store, metrics_rows(spark, ["B", "C"], 80), KEY, EXTENDED_METRICS)
    overwrite_index(metrics_rows(spark, ["B", "C"], 80), index)
    rows = {r.ticker: r for r in after.collect()}
    assert sorted(rows) == ["A", "B", "C"]
    assert rows["A"].first_open_value == 100.0 and rows["B"].first_open_value == 80.0
    assert rows["A"].rsi == 42.0 and rows["B"].rsi == 42.0 and rows["C"].rsi is None
    assert sorted(r.ticker for r in spark.read.parquet(index).collect()) == ["B", "C"]


def test_upsert_is_idempotent_and_written_nulls_replace(spark):
    store = fresh_dir(spark, "store")
    first = metrics_rows(spark, ["A"], 100)
    upsert(spark, store, first, KEY, EXTENDED_METRICS)
    nulled = first.withColumn("growth", F.lit(None).cast("double"))
    once = sorted(upsert(spark, store, nulled, KEY, EXTENDED_METRICS).collect())
    twice = sorted(upsert(spark, store, nulled, KEY, EXTENDED_METRICS).collect())
    assert once == twice and once[0].growth is None


@pytest.mark.parametrize("bad", ["null", "repeat"])
def test_upsert_rejects_bad_keys(spark, bad):
    rows = metrics_rows(spark, ["A"], 100)
    rows = rows.withColumn("company_type", F.lit(None).cast("string")) if bad == "null" else rows.unionByName(rows)
    with pytest.raises(KeyViolation):
        upsert(spark, fresh_dir(spark, "store"), rows, KEY, EXTENDED_METRICS)


def test_publish_tries_every_sink_then_fails(spark):
    store = fresh_dir(spark, "store")
    bars = bars_df(spark, [bar("2024-11-04 09:15:00", 100, 110, 90, 100, 5)])
    with pytest.raises(SinkFailure):
        publish_metrics(spark, bars, store, fresh_dir(spark, "index"), index_format="no.such.format")
    assert [r.ticker for r in read_store(spark, store, EXTENDED_METRICS).collect()] == ["AAA"]


def envelope(spark, values, partition=0, first_offset=0):
    return spark.createDataFrame(
        [(b"K", None if v is None else v.encode(), "t", partition, first_offset + i, None, 0) for i, v in enumerate(values)],
        MESSAGE,
    )


def test_bar_ingest_restart_loses_and_repeats_nothing(spark):
    topic_dir = fresh_dir(spark, "topic")
    archive, ck = fresh_dir(spark, "archive"), fresh_dir(spark, "ck")
    topic = TopicSpec("folder", topic_dir, "bars", starting_offsets="earliest", fail_on_data_loss=False)
    batches = [
        ['[{"time":"2024-11-04 09:15:00","open":1,"ticker":"A"}]', "broken"],
        ['[{"time":"2024-11-04 09:16:00","open":2,"ticker":"A"},{"open":3}]', "[]"],
    ]
    offset = 0
    for values in batches + [[], []]:
        if values:
            envelope(spark, values, first_offset=offset).write.mode("append").parquet(topic_dir)
            offset += len(values)
        start_bar_ingest(spark, topic, archive, ck, available_now=True).awaitTermination()
    assert sorted(r.open for r in read_archive(spark, archive).collect()) == [1, 2, 3]


def test_folder_topic_latest_skips_existing_messages(spark):
    topic_dir = fresh_dir(spark, "topic")
    envelope(spark, ['[{"open":1}]']).write.parquet(topic_dir)
    topic = TopicSpec("folder", topic_dir, "bars")
    stream = bar_rows(spark, topic)
    envelope(spark, ['[{"open":2}]'], first_offset=1).write.mode("append").parquet(topic_dir)
    log, ck = fresh_dir(spark, "out"), fresh_dir(spark, "ck")
    stream.writeStream.format("parquet").option("path", log).option("checkpointLocation", ck).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert [r.open for r in spark.read.schema(BAR_RECORD).parquet(log).collect()] == [2]


def test_folder_topic_detects_lost_offsets(spark):
    from tickvault.sources.topics import TopicDataLoss

    topic_dir, ck = fresh_dir(spark, "topic"), fresh_dir(spark, "ck")
    envelope(spark, ["[]", "[]", "[]"]).write.parquet(topic_dir)
    envelope(spark, ["[]"], first_offset=5).write.mode("append").parquet(topic_dir)
    strict = TopicSpec("folder", topic_dir, "ticks", starting_offsets="earliest", fail_on_data_loss=True)
    for _ in range(2):  # offsets 3 and 4 were never there
        assert trade_rows(spark, strict, ck).isStreaming
    envelope(spark, ["[]"]).write.mode("overwrite").parquet(topic_dir)
    envelope(spark, ["[]", "[]"], first_offset=5).write.mode("append").parquet(topic_dir)
    with pytest.raises(TopicDataLoss):
        trade_rows(spark, strict, ck)
    lenient = TopicSpec("folder", topic_dir, "bars", starting_offsets="earliest", fail_on_data_loss=False)
    assert bar_rows(spark, lenient, ck).isStreaming


def test_folder_topic_may_drop_its_oldest_messages(spark):
    topic_dir, ck = fresh_dir(spark, "topic"), fresh_dir(spark, "ck")
    topic = TopicSpec("folder", topic_dir, "ticks", starting_offsets="earliest")
    for first_offset in (0, 2, 9):
        envelope(spark, ["[]"] * 4, first_offset=first_offset).write.mode("overwrite").parquet(topic_dir)
        assert trade_rows(spark, topic, ck).isStreaming


def run_changelog(spark, updates, key):
    log, ck = fresh_dir(spark, "log"), fresh_dir(spark, "ck")
    start_changelog(updates, log, ck, available_now=True).awaitTermination()
    return current_view(spark, log, key)


def test_live_trade_aggregates_equal_batch(spark):
    import json

    page1 = [trade("AAA", "2024-01-02 10:00:05", volume=1), trade("AAA", "2024-01-02 10:00:30", volume=2, price=11.0)]
    page2 = page1[1:] + [trade("AAA", "2024-01-02 10:01:00", volume=3, segment=None)]
    fields = TRADE_RECORD.fieldNames()
    values = [json.dumps([dict(zip(fields, t)) for t in page]) for page in (page1, page2)]
    topic_dir = fresh_dir(spark, "topic")
    envelope(spark, values).write.parquet(topic_dir)
    topic = TopicSpec("folder", topic_dir, "ticks", starting_offsets="earliest")
    decoded = flatten_records(spark.read.parquet(topic_dir), TRADE_RECORD)
    live_bars = run_changelog(spark, live_minute_bars(trade_rows(spark, topic)), ["ticker", "minute"])
    assert sorted(live_bars.collect()) == sorted(bars_from_trades(decoded).collect())
    live_flow = run_changelog(
        spark, live_investor_flow(trade_rows(spark, topic)), ["ticker", "orderType", "investorType"]
    )
    assert sorted(live_flow.collect(), key=str) == sorted(investor_flow(decoded).collect(), key=str)


def test_live_ticker_metrics_equal_batch(spark):
    import json

    bars = [bar("2024-11-04 09:15:00", 100, 130, 90, 120, 1000), bar("2024-11-05 09:15:00", 110, 150, 105, 140, 2000)]
    fields = BAR_RECORD.fieldNames()
    values = [json.dumps([dict(zip(fields, b))]) for b in bars] + [json.dumps([dict(zip(fields, bars[0]))])]
    topic_dir = fresh_dir(spark, "topic")
    envelope(spark, values).write.parquet(topic_dir)
    topic = TopicSpec("folder", topic_dir, "bars", starting_offsets="earliest", max_files_per_trigger=1)
    live = run_changelog(spark, live_ticker_metrics(bar_rows(spark, topic)), KEY)
    batch = ticker_metrics(flatten_records(spark.read.parquet(topic_dir), BAR_RECORD))
    assert live.collect() == batch.collect()


def test_compacted_archive_keeps_rows_and_prunes_weeks(spark, tables):
    import datetime as dt

    from tickvault.operators.metrics import compacted_weekly_metrics, weekly_metrics
    from tickvault.plans.maintenance import compact_archive
    from tickvault.session import read_table
    from tickvault.sources.archive import read_compacted_archive

    bars = read_table(spark, tables, "bar_archive")
    out = fresh_dir(spark, "compacted")
    compact_archive(bars, out)
    compacted = read_compacted_archive(spark, out)
    assert compacted.count() == bars.count()
    assert compacted.where("trade_date IS NULL").count() == bars.where("time IS NULL").count()
    as_of = dt.date(2024, 10, 30)
    pruned = compacted_weekly_metrics(compacted, as_of)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert sorted(pruned.collect()) == sorted(weekly_metrics(bars, as_of).collect())


def test_concurrent_ingest_runs_both_streams_without_blocking(spark):
    import json

    from tickvault.sources.archive import read_archive
    from tickvault.sinks.files import read_index
    from tickvault.streaming.ingest import TickIngestTargets, await_all, await_any, start_concurrent_ingest

    bar_dir, trade_dir = fresh_dir(spark, "bars"), fresh_dir(spark, "trades")
    envelope(spark, ['[{"open":1},{"open":2}]', "bad"]).write.parquet(bar_dir)
    page = [dict(zip(TRADE_RECORD.fieldNames(), trade("AAA", "2024-01-02 10:00:05")))]
    envelope(spark, [json.dumps(page), json.dumps(page[0])]).write.parquet(trade_dir)
    bars = TopicSpec("folder", bar_dir, "bars", starting_offsets="earliest", fail_on_data_loss=False)
    trades = TopicSpec("folder", trade_dir, "trades", starting_offsets="earliest")
    archive, archive_ck = fresh_dir(spark, "archive"), fresh_dir(spark, "archive-ck")
    targets = TickIngestTargets(fresh_dir(spark, "index"), fresh_dir(spark, "index-ck"))
    queries = start_concurrent_ingest(spark, bars, archive, archive_ck, trades, targets, available_now=True)
    assert len(queries) == 2
    assert await_any(spark, queries, 120)
    await_all(queries)
    assert read_archive(spark, archive).count() == 2
    assert read_index(spark, targets.index_dir, TRADE_RECORD).count() == 2


def test_live_minute_bars_with_bounded_state_equal_batch(spark):
    import json

    pages = [
        [trade("AAA", "2024-01-02 10:00:05", volume=1), trade("AAA", "2024-01-02 10:00:30", volume=2, price=11.0)],
        [trade("AAA", "2024-01-02 10:00:30", volume=2, price=11.0), trade("AAA", "2024-01-02 10:02:00", volume=3)],
        [trade("AAA", "2024-01-02 10:05:00", volume=4)],
    ]
    fields = TRADE_RECORD.fieldNames()
    topic_dir = fresh_dir(spark, "topic")
    for i, page in enumerate(pages):
        envelope(spark, [json.dumps([dict(zip(fields, t)) for t in page])], first_offset=i).write.mode(
            "append"
        ).parquet(topic_dir)
    topic = TopicSpec("folder", topic_dir, "ticks", starting_offsets="earliest", max_files_per_trigger=1)
    decoded = flatten_records(spark.read.parquet(topic_dir), TRADE_RECORD)
    bounded = live_minute_bars(trade_rows(spark, topic), horizon="1 hour")
    live = run_changelog(spark, bounded, ["ticker", "minute"])
    assert sorted(live.collect()) == sorted(bars_from_trades(decoded).collect())
    assert live.schema["minute"].dataType.simpleString() == "timestamp_ntz"


def test_tick_ingest_starts_every_sink_then_reports_the_failed_one(spark):
    from tickvault.streaming.ingest import TickIngestTargets, await_all, start_tick_ingest

    topic_dir = fresh_dir(spark, "topic")
    envelope(spark, ['[{"ticker":"AAA","time":"2024-01-02 10:00:05"}]']).write.parquet(topic_dir)
    topic = TopicSpec("folder", topic_dir, "trades", starting_offsets="earliest")
    targets = TickIngestTargets(fresh_dir(spark, "index"), fresh_dir(spark, "index-ck"), fresh_dir(spark, "console-ck"))
    with pytest.raises(SinkFailure) as failure:
        start_tick_ingest(spark, topic, targets, available_now=True, index_format="no.such.format")
    await_all(failure.value.running)
    assert len(failure.value.running) == 1 and len(failure.value.errors) == 1


def test_console_prints_rows_and_says_how_many_it_left_out(spark, capsys):
    folder = fresh_dir(spark, "topic")
    values = [f'[{{"ticker":"T{i}"}}]' for i in range(5)]
    envelope(spark, values).coalesce(1).write.parquet(folder)
    topic = TopicSpec("folder", folder, "trades", starting_offsets="earliest")
    start_console_sink(trade_rows(spark, topic), fresh_dir(spark, "ck"), available_now=True, num_rows=3).awaitTermination()
    printed = capsys.readouterr().out
    assert sum(f"|T{i} " in printed for i in range(5)) == 3
    assert "2 more rows of batch 0 are not shown" in printed
