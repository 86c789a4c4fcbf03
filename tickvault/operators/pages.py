"""What the overlapping pages of newest trades tell: the actual trades, and where some may be lost.

Pages of one ticker overlap, and a page may be published again, so one trade arrives in many
messages. A trade has no id; what tells copies of a trade from identical trades is that a single
page never lists one trade twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.codec import decode_records, payload_text
from tickvault.operators.trades import timed_trades
from tickvault.schemas import TRADE_FIELDS, TRADE_RECORD

MESSAGE_ID = ["topic", "partition", "offset"]
#: Trades on a full page; a page with fewer left none of its day out.
PAGE_SIZE = 100


def trade_tape(messages: DataFrame) -> DataFrame:
    """One row per trade, its fields unchanged; ``trade_no`` numbers identical trades from 1.

    A record stands for as many trades as the message with most copies of it holds. Records
    without a ticker or a valid time are left out.
    """
    records = messages.select(*MESSAGE_ID, F.inline(decode_records("value", TRADE_RECORD)))
    in_message = timed_trades(records).groupBy(*MESSAGE_ID, *TRADE_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    most = in_message.groupBy(*TRADE_FIELDS).agg(F.max("n").cast("int").alias("n"))
    return most.select(*TRADE_FIELDS, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("trade_no"))


def lost_trades(messages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Stretches of a ticker's day between two pages that did not overlap.

    A page covers the time from its earliest to its latest trade of a day, and a page that is not
    full covers the day from midnight on. ``gap_from`` is the last second covered before
    the gap, ``gap_to`` the first one after it. Messages with a single trade object are no pages.
    Pages are reduced to the latest end per start, so a day has at most one row per second.
    """
    pages = messages.where(payload_text("value").rlike(r"^\s*\[")).select(
        *MESSAGE_ID, decode_records("value", TRADE_RECORD).alias("records")
    )
    records = pages.select(*MESSAGE_ID, (F.size("records") < page_size).alias("whole"), F.inline("records"))
    covered = (
        timed_trades(records)
        .groupBy(*MESSAGE_ID, "whole", "ticker", F.to_date("ts").alias("day"))
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    )
    start = F.when(F.col("whole"), F.col("day").cast("timestamp_ntz")).otherwise(F.col("first"))
    stretches = covered.groupBy("ticker", "day", start.alias("gap_to")).agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("ticker", "day").orderBy("gap_to").rowsBetween(Window.unboundedPreceding, -1)
    return (
        stretches.withColumn("gap_from", F.max("last").over(earlier))
        .where(F.col("gap_from") < F.col("gap_to"))
        .select("ticker", "gap_from", "gap_to")
    )
