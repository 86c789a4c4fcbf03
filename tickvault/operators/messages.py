"""Shaping topic messages: decode, explode and flatten, and pack.

The decode-explode-flatten chain is the batch form of the ingest streams; the
same functions run on a streaming DataFrame. Packing is its inverse: it turns
bar rows into one JSON array message per ticker and week, and decoding such a
message gives back exactly the bars packed into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.codec import decode_records, encode_record, encode_records, payload_text
from tickvault.functions.timefmt import parse_wire_time, week_monday
from tickvault.schemas import BAR_FIELDS


def message_text(messages: DataFrame) -> DataFrame:
    """Only the payload, as text; key and envelope columns dropped."""
    return messages.select(payload_text("value").alias("value"))


def decode_messages(messages: DataFrame, record: T.StructType) -> DataFrame:
    """``partition``, ``offset`` and the decoded ``records`` array per message."""
    return messages.select("partition", "offset", decode_records("value", record).alias("records"))


def explode_records(decoded: DataFrame) -> DataFrame:
    """One row per array element, with its 0-based position ``pos`` and record ``r``.

    A null or empty array emits nothing; an all-null element is still a row.
    """
    return decoded.select(
        "partition", "offset", F.posexplode("records").alias("pos", "r")
    ).withColumn("pos", F.col("pos").cast("int"))


def flatten_records(messages: DataFrame, record: T.StructType) -> DataFrame:
    """Every decoded record of every message as a row of its fields.

    ``inline`` explodes and flattens in one generator. Nothing is filtered,
    sorted or de-duplicated: a message published twice gives its rows twice.
    The payload is decoded inside the generator: Spark would filter a column of
    arrays for empty ones first, and decode every message twice.
    """
    return messages.select(F.inline(decode_records("value", record)))


def _bar_entry(ts: str = "_ts") -> Column:
    """Sort entry of one bar: its time, then every field behind a null flag.

    Sorting these entries orders bars by time and breaks ties on the fields
    with non-null values before nulls, so a message's bytes never depend on
    the order the bars arrived in.
    """
    key = []
    for name in BAR_FIELDS:
        key += [F.col(name).isNull().alias(f"{name}_null"), F.col(name).alias(name)]
    return F.struct(F.col(ts).alias("ts"), F.struct(*key).alias("key"))


def _packed_bars() -> Column:
    """The bars of one group as a JSON array, in order; each is rebuilt from its sort entry."""
    entries = F.array_sort(F.collect_list(_bar_entry()))
    return encode_records(F.transform(entries, lambda e: F.struct(*(e["key"][name].alias(name) for name in BAR_FIELDS))))


def pack_messages(bars: DataFrame, max_rows: int | None = None) -> DataFrame:
    """One JSON array message of bars per ticker and week.

    Bars without a ticker or a valid time are left out. ``key`` is the ticker
    in UTF-8, ``value`` the week's bars in ascending time with all eight
    fields (nulls written as null). A week of minute bars bounds each group.

    With ``max_rows``, a ticker-week is cut into consecutive messages of at
    most that many bars (``part`` numbers them from 0), so no message grows
    with repeated crawls of one week. Numbering the bars ranks them in a
    window per ticker-week, whose sort spills to disk instead of holding the
    group in memory.
    """
    timed = bars.where(F.col("ticker").isNotNull()).withColumn("_ts", parse_wire_time("time"))
    timed = timed.where(F.col("_ts").isNotNull()).withColumn("week_start", week_monday("_ts"))
    groups = ["ticker", "week_start"]
    if max_rows is not None:
        tie_break = [F.col(c).asc_nulls_last() for c in BAR_FIELDS]
        order = Window.partitionBy("ticker", "week_start").orderBy("_ts", *tie_break)
        timed = timed.withColumn("part", F.floor((F.row_number().over(order) - 1) / max_rows).cast("int"))
        groups.append("part")
    packed = timed.groupBy(*groups).agg(_packed_bars().alias("value"))
    return packed.select(F.col("ticker").cast("binary").alias("key"), *groups[1:], "value")


def pack_record_messages(rows: DataFrame, key: str = "ticker") -> DataFrame:
    """One JSON object message per row (the single-record shape of a live feed).

    ``key`` names the column whose UTF-8 text keys the message; every column
    of the row goes into the object, nulls written as null. No grouping, so
    no shuffle.
    """
    return rows.select(
        F.col(key).cast("binary").alias("key"),
        encode_record(F.struct(*rows.columns)).alias("value"),
    )


def pack_ticker_messages(bars: DataFrame) -> DataFrame:
    """One JSON array message per ticker over all its bars, with a count.

    For bars already cut to one week; ``records`` is the number of bars.
    """
    timed = bars.withColumn("_ts", parse_wire_time("time"))
    return timed.groupBy("ticker").agg(
        F.count(F.lit(1)).cast("int").alias("records"), _packed_bars().alias("value")
    )

