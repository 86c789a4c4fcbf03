"""Data-quality checks on archived bars and topic messages.

Each check labels rows instead of dropping them silently: callers route the
failing rows to a quarantine and pass the rest on unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.functions.codec import decode_records
from tickvault.functions.timefmt import epoch_seconds, parse_wire_time
from tickvault.schemas import BAR_FIELDS

# Largest volume a 32-bit feed field can carry.
MAX_FEED_VOLUME = 2147483647


def bar_failure(time: str = "time") -> Column:
    """The first rule a bar breaks, or null for a valid bar.

    Rules, in order: ``time`` (missing or not a wire time), ``ticker``
    (null), ``null_price`` (a price missing), ``nonpositive`` (a price at or
    below 0), ``high_low`` (high below low), ``outside`` (open or close
    outside [low, high]) and ``volume`` (null, negative or beyond 32 bits).
    """
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    low, high = F.col("low"), F.col("high")
    any_null = F.lit(False)
    non_positive = F.lit(False)
    for p in prices:
        any_null = any_null | p.isNull()
        non_positive = non_positive | (p <= 0)
    outside = (
        (F.col("open") < low) | (F.col("open") > high) | (F.col("close") < low) | (F.col("close") > high)
    )
    volume = F.col("volume")
    return (
        F.when(parse_wire_time(time).isNull(), "time")
        .when(F.col("ticker").isNull(), "ticker")
        .when(any_null, "null_price")
        .when(non_positive, "nonpositive")
        .when(high < low, "high_low")
        .when(outside, "outside")
        .when(volume.isNull() | (volume < 0) | (volume > MAX_FEED_VOLUME), "volume")
    )


def label_bars(bars: DataFrame) -> DataFrame:
    """Bars with a ``reason`` column: the first broken rule, null if valid."""
    return bars.select(*BAR_FIELDS, bar_failure().alias("reason"))


def invalid_bars(bars: DataFrame) -> DataFrame:
    """Only the failing bars, each with its reason."""
    return label_bars(bars).where(F.col("reason").isNotNull())


def valid_bars(bars: DataFrame) -> DataFrame:
    """Only the bars that break no rule, columns unchanged."""
    return bars.where(bar_failure().isNull())


def company_type_conflicts(bars: DataFrame) -> DataFrame:
    """Tickers whose bars carry two or more distinct company types.

    The per-ticker set of types is tiny (one entry per type), so
    ``collect_set`` stays small whatever the bar count.
    """
    rows = bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull())
    per_ticker = rows.groupBy("ticker").agg(
        F.sort_array(F.collect_set("companyType")).alias("company_types"),
        F.count(F.lit(1)).alias("bars"),
    )
    return per_ticker.where(F.size("company_types") >= 2)


def bar_replay_report(bars: DataFrame) -> DataFrame:
    """Per ticker and day: rows, distinct rows, and times with conflicting bars.

    Three reducing aggregates: copies per distinct row, distinct rows per
    ticker and time, then counts per ticker and day.
    """
    dated = bars.where(F.col("ticker").isNotNull()).withColumn("ts", parse_wire_time("time"))
    dated = dated.where(F.col("ts").isNotNull()).withColumn("trade_date", F.to_date("ts"))
    copies = dated.groupBy(*BAR_FIELDS, "trade_date").agg(F.count(F.lit(1)).alias("copies"))
    per_time = copies.groupBy("ticker", "trade_date", "time").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_time.groupBy("ticker", "trade_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.when(F.col("distinct_rows") >= 2, True)).alias("conflicting_times"),
    )


def payload_status(found: Column | str = "found", value: Column | str = "value") -> tuple[Column, Column]:
    """``(status, records)`` of a message payload that decodes to ``found`` records, null if it does not decode.

    ``null`` for a null value; ``invalid`` for text that is not UTF-8 JSON,
    truncated or empty, a JSON scalar, or an array with a non-object element;
    ``empty`` for ``[]``; otherwise ``ok`` with the number of records it
    decodes to (a bare object counts 1).
    """
    found, value = (F.col(c) if isinstance(c, str) else c for c in (found, value))
    status = (
        F.when(value.isNull(), "null")
        .when(found.isNull(), "invalid")
        .when(found == 0, "empty")
        .otherwise("ok")
    )
    return status, F.coalesce(found, F.lit(0))


def payload_validation(messages: DataFrame, record: T.StructType) -> DataFrame:
    """Status and record count of every message, with its envelope and value.

    The records are counted in a column of their own: status and count both build on it, and
    would otherwise decode the payload again for each use.
    """
    envelope = ["topic", "partition", "offset", "key", "value"]
    counted = messages.select(*envelope, F.array_size(decode_records("value", record)).alias("found"))
    status, records = payload_status()
    return counted.select(*envelope, status.alias("status"), records.alias("records"))


def late_messages(messages: DataFrame, record: T.StructType, exchange_offset_hours: int = 7) -> DataFrame:
    """How late each message reached the topic relative to its newest record.

    ``newest_time`` is the latest parseable record time (exchange clock).
    ``lag_seconds`` is the broker timestamp moved to exchange time minus
    ``newest_time``, in whole seconds rounded down. Both sides become plain
    seconds counts, so the session time zone plays no part.
    """
    decoded = messages.select(
        "partition",
        "offset",
        "timestamp",
        F.array_max(
            F.transform(decode_records("value", T.StructType([record["time"]])), lambda r: parse_wire_time(r["time"]))
        ).alias("newest_time"),
    ).where(F.col("newest_time").isNotNull())
    newest_seconds = epoch_seconds("newest_time")
    broker_seconds = F.floor(F.unix_micros("timestamp") / F.lit(1_000_000))
    return decoded.select(
        "partition",
        "offset",
        "newest_time",
        (broker_seconds + exchange_offset_hours * 3600 - newest_seconds).cast("long").alias("lag_seconds"),
    )


# Trading session as minute-of-day ranges [start, end): 09:15-11:30, 13:00-14:30
# and the 14:45 closing match. A bar at hh:mm covers that minute.
SESSION_MINUTES = [(9 * 60 + 15, 11 * 60 + 30), (13 * 60, 14 * 60 + 30), (14 * 60 + 45, 14 * 60 + 46)]
SESSION_LENGTH = sum(end - start for start, end in SESSION_MINUTES)


def gap_report(bars: DataFrame) -> DataFrame:
    """Per ticker and trading day: session minutes with and without a bar.

    ``bar_minutes`` counts distinct session minutes holding at least one bar,
    ``missing_minutes`` the rest of the session, ``off_session_bars`` bars
    timed outside it. Two reducing aggregates: per ticker, day and minute,
    then per ticker and day.
    """
    timed = bars.where(F.col("ticker").isNotNull()).withColumn("ts", parse_wire_time("time"))
    timed = timed.where(F.col("ts").isNotNull())
    minute = F.hour("ts") * 60 + F.minute("ts")
    per_minute = timed.groupBy("ticker", F.to_date("ts").alias("trade_date"), minute.alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    in_session = F.lit(False)
    for start, end in SESSION_MINUTES:
        in_session = in_session | ((F.col("m") >= start) & (F.col("m") < end))
    return per_minute.groupBy("ticker", "trade_date").agg(
        F.count(F.when(in_session, True)).alias("bar_minutes"),
        (F.lit(SESSION_LENGTH) - F.count(F.when(in_session, True))).alias("missing_minutes"),
        F.coalesce(F.sum(F.when(~in_session, F.col("n"))), F.lit(0)).alias("off_session_bars"),
    )
