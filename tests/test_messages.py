"""Payload decoding, flattening and packing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests.rows import bar, bars_df
from tickvault.functions.codec import decode_records
from tickvault.operators import messages, quality
from tickvault.plans import maintenance
from tickvault.schemas import BAR_RECORD, MESSAGE


def decode_one(spark, payload):
    df = spark.createDataFrame([(payload,)], "v string")
    return df.select(decode_records(F.col("v").cast("binary"), BAR_RECORD).alias("r")).collect()[0].r


@pytest.mark.parametrize(
    "payload, count",
    [
        ('[{"time":"a","open":1},{"time":"b"}]', 2),
        ('{"time":"b","open":2}', 1),
        ("[]", 0),
        ("", None),
        (None, None),
        ("not json", None),
        ('[{"time":"x"', None),
        ('[{"open":1},5]', None),
        ("[{}]", 1),
        ("[null]", 1),
        ("5", None),
    ],
)
def test_payload_shapes(spark, payload, count):
    records = decode_one(spark, payload)
    assert (None if records is None else len(records)) == count


def test_mistyped_fields_become_null_and_numbers_become_text(spark):
    (rec,) = decode_one(spark, '[{"open":"7","high":1.5,"low":99999999999999999999,"ticker":5,"Close":3}]')
    assert rec.open is None and rec.high is None and rec.low is None and rec.close is None
    assert rec.ticker == "5"


def test_null_element_is_an_all_null_record(spark):
    (rec,) = decode_one(spark, "[null]")
    assert rec is not None and all(v is None for v in rec)


def test_pack_then_decode_gives_back_the_bars(spark):
    rows = [
        bar("2024-11-05 10:00:00", 2, 2, 2, 2, 2, "AAA", None),
        bar("2024-11-04 09:15:00", 1, 1, 1, 1, 1, "AAA", "CT"),
        bar("2024-11-04 09:15:00", 1, 1, 1, 1, 1, "AAA", "CT"),
        bar("2024-11-12 09:15:00", 3, None, 3, 3, 3, "AAA", "CT"),
        bar(None, 9, 9, 9, 9, 9, "AAA", "CT"),
        bar("2024-11-04 09:15:00", 4, 4, 4, 4, 4, None, "CT"),
    ]
    packed = messages.pack_messages(bars_df(spark, rows))
    assert packed.count() == 2
    by_week = {r.week_start.isoformat(): json.loads(bytes(r.value)) for r in packed.collect()}
    assert [b["time"] for b in by_week["2024-11-04"]] == [
        "2024-11-04 09:15:00",
        "2024-11-04 09:15:00",
        "2024-11-05 10:00:00",
    ]
    assert by_week["2024-11-11"][0]["high"] is None
    env = packed.select(F.col("key"), F.col("value"), F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    back = messages.flatten_records(env, BAR_RECORD)
    kept = [r for r in rows if r[0] is not None and r[6] is not None]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(kept, key=str)


def test_explode_positions_and_payload_status(spark):
    values = ['[{"open":1},{"open":2}]', "[]", None, "oops", '{"open":3}']
    env = spark.createDataFrame(
        [(None, None if v is None else v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)], MESSAGE
    )
    exploded = messages.explode_records(messages.decode_messages(env, BAR_RECORD)).collect()
    assert sorted((r.offset, r.pos, r.r.open) for r in exploded) == [(0, 0, 1), (0, 1, 2), (4, 0, 3)]
    status = {r.offset: (r.status, r.records) for r in quality.payload_validation(env, BAR_RECORD).collect()}
    assert status == {0: ("ok", 2), 1: ("empty", 0), 2: ("null", 0), 3: ("invalid", 0), 4: ("ok", 1)}


def test_quarantine_holds_the_bytes_of_bad_messages(spark, scratch):
    # Made-up payloads, some of them deliberately corrupted; one message comes twice.
    values = [b'[{"open":1},null]', b"[]", None, b"\xff[{}]", b'[{"open":1}', b'[{"open":1}', b"[1]", b"", b'{"open":"x"}']
    keys = [b"AAA", None, b"BBB", b"\xff", b"CCC", b"CCC", None, b"", b"DDD"]
    offsets = [0, 1, 2, 3, 4, 4, 6, 7, 8]
    env = spark.createDataFrame([(k, v, "t", 0, o, None, 0) for k, v, o in zip(keys, values, offsets)], MESSAGE)
    checked = maintenance.quarantine_messages(env, BAR_RECORD, scratch)
    status = ["ok", "empty", "null", *["invalid"] * 5, "ok"]
    records = [2, *[0] * 7, 1]
    assert sorted(map(tuple, checked.collect())) == [("t", 0, *row) for row in zip(offsets, status, records)]
    bad = sorted(spark.read.parquet(scratch).collect(), key=lambda r: r.offset)
    plain = lambda b: None if b is None else bytes(b)
    assert [(plain(r.key), plain(r.value), r.topic, r.partition, r.offset, r.status) for r in bad] == [
        (k, v, "t", 0, o, s) for k, v, o, s in zip(keys, values, offsets, status) if s != "ok"
    ]


def test_chunked_packing_bounds_messages_and_keeps_every_bar(spark):
    rows = [bar(f"2024-11-04 09:{m:02d}:00", m, m, m, m, 1) for m in range(15, 40)] * 2
    packed = messages.pack_messages(bars_df(spark, rows), max_rows=7).collect()
    sizes = sorted(len(json.loads(bytes(r.value))) for r in packed)
    assert max(sizes) <= 7 and sum(sizes) == 50
    decoded = [tuple(b.values()) for r in packed for b in json.loads(bytes(r.value))]
    assert sorted(decoded) == sorted(rows)


def test_record_messages_round_trip(spark):
    from tests.rows import trade, trades_df
    from tickvault.schemas import TRADE_RECORD

    rows = [trade("AAA", "2024-01-02 10:00:05"), trade("BBB", None, segment=None)]
    packed = messages.pack_record_messages(trades_df(spark, rows))
    env = packed.select("key", "value", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"))
    back = messages.flatten_records(env, TRADE_RECORD).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    assert sorted(bytes(r.key) for r in packed.collect()) == [b"AAA", b"BBB"]
