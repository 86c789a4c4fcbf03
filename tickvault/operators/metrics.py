"""Per-ticker metrics over minute bars.

The metrics row of a ``(ticker, company_type)`` key holds total volume, the
highest high and lowest low, the earliest and latest bar time with that bar's
open, and two percentages: the high-to-low range and the open-to-open growth,
both relative to the first open.

``ticker_metrics`` computes the whole row with one grouped aggregate: a single
scan and a single shuffle on the key. Every aggregate in it (``sum``, ``max``,
``min``, ``min_by``, ``max_by``) merges partial results, so each map task
reduces its rows to one buffer per key before the shuffle and a ticker holding
a large share of all bars never lands whole on one task.

First and last opens use ``min_by``/``max_by`` on the parsed time instead of
positional ``first``/``last``: the open reported always belongs to a bar at
the reported time. Of bars tied at that time (a re-crawl that revised a bar)
any one may give it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.percent import growth, price_range_percent
from tickvault.functions.timefmt import epoch_seconds, parse_wire_time, week_monday
from tickvault.operators.joins import join_dimension
from tickvault.schemas import KEY, METRIC_COLUMNS
from tickvault.session import checkpointed


def keyed_bars(bars: DataFrame) -> DataFrame:
    """Bars with ``company_type`` naming and a parsed zone-less ``ts``."""
    return bars.select(
        "ticker",
        F.col("companyType").alias("company_type"),
        parse_wire_time("time").alias("ts"),
        "open",
        "high",
        "low",
        "close",
        "volume",
    )


def earliest(value: str, ts: str = "ts") -> Column:
    """``value`` of a row at the earliest non-null ``ts``.

    Of rows tied at that time, one with a value comes before one without, and any of those
    with a value may be taken. The key is one long, so the aggregate stays hash-based.
    """
    return F.min_by(value, epoch_seconds(ts) * 2 + F.col(value).isNull().cast("long"))


def latest(value: str, ts: str = "ts") -> Column:
    """``value`` of a row at the latest non-null ``ts``, ties as in ``earliest``."""
    return F.max_by(value, epoch_seconds(ts) * 2 + F.col(value).isNotNull().cast("long"))


def extremes_aggs() -> list[Column]:
    return [
        F.try_sum("volume").alias("total_volume"),
        F.max("high").cast("double").alias("max_high"),
        F.min("low").cast("double").alias("min_low"),
    ]


def first_aggs() -> list[Column]:
    return [
        F.min("ts").alias("first_time"),
        earliest("open").cast("double").alias("first_open_value"),
    ]


def end_aggs() -> list[Column]:
    return [
        F.max("ts").alias("end_time"),
        latest("open").cast("double").alias("end_open_value"),
    ]


def volume_extremes(bars: DataFrame) -> DataFrame:
    """Per key: total volume (null if it exceeds 64 bits), highest high and lowest low.

    Null key parts form groups of their own; bars without a valid time count.
    """
    return keyed_bars(bars).groupBy(*KEY).agg(*extremes_aggs())


def first_open(bars: DataFrame) -> DataFrame:
    """Per key: the earliest bar time and the open of a bar at that time."""
    return keyed_bars(bars).groupBy(*KEY).agg(*first_aggs())


def end_open(bars: DataFrame) -> DataFrame:
    """Per key: the latest bar time and the open (not close) of a bar then."""
    return keyed_bars(bars).groupBy(*KEY).agg(*end_aggs())


def join_summaries(extremes: DataFrame, firsts: DataFrame, ends: DataFrame) -> DataFrame:
    """Inner-join three per-key summaries on ``(ticker, company_type)``.

    Keys with a null part never match, so they drop out. Each input holds one
    row per key, so the joins shuffle only summary rows.
    """
    return (
        extremes.join(firsts, KEY, "inner")
        .join(ends, KEY, "inner")
        .select(*METRIC_COLUMNS[:9])
    )


def with_ratios(summary: DataFrame) -> DataFrame:
    """Add ``price_range_percent`` and ``growth`` to a joined summary."""
    return summary.withColumns(
        {"price_range_percent": price_range_percent(), "growth": growth()}
    )


def metrics_of_keyed(keyed: DataFrame) -> DataFrame:
    """The metrics row per key from typed rows (``ticker``, ``company_type``,
    ``ts``, prices and volume), keys with a null part dropped."""
    rows = keyed.where(F.col("ticker").isNotNull() & F.col("company_type").isNotNull())
    summary = rows.groupBy(*KEY).agg(*extremes_aggs(), *first_aggs(), *end_aggs())
    return with_ratios(summary).select(*METRIC_COLUMNS)


def ticker_metrics(bars: DataFrame) -> DataFrame:
    """The eleven-column metrics row per ``(ticker, company_type)``.

    Bars with a null ticker or company type are dropped (the filter reaches
    the Parquet scan). Repeated bars all count.
    """
    keyed = keyed_bars(bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull()))
    return metrics_of_keyed(keyed)


def continued_metrics(bars: DataFrame, trade_bars: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ticker metrics over the archived bars, continued by the minute bars of later trades.

    Of ``trade_bars`` (ticker, minute, prices, volume) those later than their ticker's last archived
    bar count, with the company type of the ticker's row in ``profiles``.
    """
    archived = keyed_bars(bars)
    ends = checkpointed(archived.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.max("ts").alias("archived_to")))
    newer = join_dimension(trade_bars, ends, "ticker").where("archived_to is null or minute > archived_to")
    types = profiles.select("ticker", F.col("companyType").alias("company_type"))
    continued = join_dimension(newer, types, "ticker").withColumn("ts", F.col("minute")).select(*archived.columns)
    return metrics_of_keyed(archived.unionByName(continued))


def compacted_weekly_metrics(compacted: DataFrame, as_of: dt.date) -> DataFrame:
    """Weekly metrics over the compacted archive (typed, partitioned by date).

    The ``trade_date`` range prunes the scan to the week's date folders
    before any file is opened; the ``ts`` range keeps the exact bounds.
    """
    start, end = previous_week_bounds(as_of)
    first_day, last_day = start.date().isoformat(), (end.date() - dt.timedelta(days=1)).isoformat()
    week = compacted.where(
        (F.col("trade_date") >= F.lit(first_day).cast("date"))
        & (F.col("trade_date") <= F.lit(last_day).cast("date"))
        & (F.col("ts") >= F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
        & (F.col("ts") < F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    )
    return metrics_of_keyed(week.select("ticker", "company_type", "ts", "open", "high", "low", "close", "volume"))


def metrics_preview(metrics: DataFrame, n: int = 35) -> DataFrame:
    """The first ``n`` metrics rows in key order (a top-n, not a full sort)."""
    return metrics.orderBy(*KEY).limit(n)


def show_metrics_preview(metrics: DataFrame, n: int = 35) -> DataFrame:
    """Print the first ``n`` rows in key order, values untruncated, and return them.

    They are kept, so that using the result doesn't compute the metrics again.
    """
    preview = checkpointed(metrics_preview(metrics, n)).orderBy(*KEY)
    preview.show(n, truncate=False)
    return preview


def top_growth(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the highest growth, ranked 1 to n.

    Ties go to the smaller ticker, then company type. ``orderBy().limit()``
    plans as a per-partition top-n followed by a merge, so no full sort of
    the metrics happens; the rank window then runs over ``n`` rows only.
    """
    order = [F.col("growth").desc(), F.col("ticker").asc(), F.col("company_type").asc()]
    top = metrics.where(F.col("growth").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "ticker",
        "company_type",
        "growth",
    )


def company_type_rollup(metrics: DataFrame) -> DataFrame:
    """Per company type: distinct tickers, summed volume and mean growth."""
    return metrics.groupBy("company_type").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.try_sum("total_volume").alias("total_volume"),
        F.avg("growth").alias("mean_growth"),
    )


def previous_week_bounds(as_of: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Start and end (exclusive) of the Monday-to-Sunday week before ``as_of``."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    start = dt.datetime.combine(monday - dt.timedelta(days=7), dt.time())
    return start, dt.datetime.combine(monday, dt.time())


def time_between(bars: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Bars whose parsed time lies in ``[start, end)``; rows unchanged.

    Wire times are fixed-width text that sorts like the time it spells, so a
    text range on ``time`` is added beside the exact test. Only the text range
    reaches the Parquet scan, where row-group statistics can skip whole files
    of other weeks; the exact test then drops malformed text.
    """
    lo = start.strftime("%Y-%m-%d %H:%M:%S")
    hi = end.strftime("%Y-%m-%d %H:%M:%S")
    ts = parse_wire_time("time")
    return bars.where(
        (F.col("time") >= F.lit(lo))
        & (F.col("time") < F.lit(hi))
        & (ts >= F.lit(lo).cast("timestamp_ntz"))
        & (ts < F.lit(hi).cast("timestamp_ntz"))
    )


def previous_week(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Bars of the Monday-to-Sunday week before the week holding ``as_of``."""
    start, end = previous_week_bounds(as_of)
    return time_between(bars, start, end)


def weekly_metrics(bars: DataFrame, as_of: dt.date) -> DataFrame:
    """Ticker metrics over the calendar week before ``as_of`` only."""
    return ticker_metrics(previous_week(bars, as_of))


def weekly_metrics_history(bars: DataFrame) -> DataFrame:
    """Ticker metrics for every calendar week, keyed by the week's Monday.

    One aggregate grouped by key and week: a single pass computes all weeks.
    """
    keyed = keyed_bars(
        bars.where(F.col("ticker").isNotNull() & F.col("companyType").isNotNull())
    ).where(F.col("ts").isNotNull())
    summary = keyed.groupBy(*KEY, week_monday("ts").alias("week_start")).agg(
        *extremes_aggs(), *first_aggs(), *end_aggs()
    )
    return with_ratios(summary).select(*METRIC_COLUMNS, "week_start")


def ratios_of_snapshot(snapshot: DataFrame) -> DataFrame:
    """Recompute both percentages from the stored inputs of a metrics table."""
    return snapshot.select(
        *KEY, price_range_percent().alias("price_range_percent"), growth().alias("growth")
    )


def index_view(metrics: DataFrame) -> DataFrame:
    """The eleven serving columns with ``company_type`` named ``companyType``."""
    return metrics.select(*METRIC_COLUMNS).withColumnRenamed("company_type", "companyType")


# Columns compared when deciding whether a stored metrics row changed.
COMPARED_COLUMNS = METRIC_COLUMNS[2:]


def metrics_changes(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each key as new, changed, unchanged or gone.

    A full outer join of two one-row-per-key tables (key parts are never
    null on either side). In the compared columns nulls equal nulls and
    doubles compare exactly.
    """
    f = fresh.select(*KEY, *[F.col(c).alias(f"f_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("f_in"))
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("s_in"))
    joined = f.join(s, KEY, "full_outer")
    same = F.lit(True)
    for c in COMPARED_COLUMNS:
        same = same & F.col(f"f_{c}").eqNullSafe(F.col(f"s_{c}"))
    status = (
        F.when(F.col("s_in").isNull(), "new")
        .when(F.col("f_in").isNull(), "gone")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return joined.select(*KEY, status.alias("status"))


def industry_rollup(metrics: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll ticker metrics up by the industry of each ticker's current profile.

    ``profiles`` holds one row per ticker (see ``profiles.latest_profile``);
    tickers without a profile fall under a null industry.
    """
    tagged = join_dimension(metrics, profiles.select("ticker", "industry"), "ticker", "left")
    return tagged.groupBy("industry").agg(
        F.count_distinct("ticker").alias("tickers"),
        F.try_sum("total_volume").alias("total_volume"),
        F.avg("growth").alias("mean_growth"),
    )
