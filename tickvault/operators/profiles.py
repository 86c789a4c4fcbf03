"""Company profiles: the row that counts per ticker, and stamping bars with it.

A crawl fetches a ticker's profile and may get several rows back, which can
disagree; tickers also change company type over time. The profile that counts
is the one fetched last, and within that fetch the first row returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickvault.functions.timefmt import parse_wire_time
from tickvault.operators.joins import join_dimension
from tickvault.schemas import BAR_FIELDS


def latest_profile(listings: DataFrame) -> DataFrame:
    """One listings row per ticker: latest ``fetchedAt``, then lowest ``rowInFetch``.

    A grouped ``max_by`` over a struct of the row, ordered by
    ``(fetchedAt, -rowInFetch)``: partial aggregation keeps one candidate per
    ticker and task, so no ticker's history is ever gathered in one place.
    """
    columns = listings.columns
    rank = F.struct(F.col("fetchedAt"), -F.col("rowInFetch"))
    best = listings.groupBy("ticker").agg(F.max_by(F.struct(*columns), rank).alias("p"))
    return best.select(*[F.col(f"p.{c}").alias(c) for c in columns])


def enrich_company_type(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Replace each bar's ``companyType`` with its ticker's current profile type.

    Bars of tickers without a profile, or with a null ticker, get null. The
    per-ticker profile table is joined with a checked broadcast, so the bars
    are not shuffled; the row count equals the input's.
    """
    profiles = latest_profile(listings).select("ticker", F.col("companyType").alias("_profile_type"))
    columns = [F.col("_profile_type").alias(c) if c == "companyType" else F.col(c) for c in bars.columns]
    return join_dimension(bars, profiles, "ticker", "left").select(*columns)


def exchange_time(instant: str, offset_hours: int = 7) -> Column:
    """An instant as the exchange's wall-clock time, whatever the session's time zone."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    since_1970 = F.make_dt_interval(F.lit(0), F.lit(offset_hours), F.lit(0), seconds)
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_1970


def company_type_periods(listings: DataFrame) -> DataFrame:
    """Per ticker, the successive periods in which its profiles gave one company type.

    ``valid_from`` is null for the first period, which also holds for all time before it, and
    ``valid_to`` for the last. A type that comes back later starts a new period.
    """
    fetches = Window.partitionBy("ticker").orderBy("fetchedAt")
    typed = listings.groupBy("ticker", "fetchedAt").agg(F.min_by("companyType", "rowInFetch").alias("company_type"))
    is_first = F.row_number().over(fetches) == 1
    same = F.col("company_type").eqNullSafe(F.lag("company_type").over(fetches))
    starts = typed.withColumn("is_first", is_first).withColumn("same", same).where("is_first or not same")
    start = exchange_time("fetchedAt")
    return starts.select(
        "ticker",
        F.when(~F.col("is_first"), start).alias("valid_from"),
        F.lead(start).over(fetches).alias("valid_to"),
        "company_type",
    )


def bars_in_periods(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Every bar once, with the period (``owner``, ``valid_from``, ``valid_type``) valid at its time.

    Bars of tickers without a profile, and those without a valid time, have no period.
    """
    spans = periods.select(
        F.col("ticker").alias("owner"), "valid_from", "valid_to", F.col("company_type").alias("valid_type")
    )
    ts = parse_wire_time("time")
    inside = (
        (F.col("ticker") == F.col("owner"))
        & ts.isNotNull()
        & (F.col("valid_from").isNull() | (ts >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (ts < F.col("valid_to")))
    )
    return join_dimension(bars.select(*BAR_FIELDS), spans, inside, "left")


def restamp_company_type(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Bars with the company type valid at their time; those without a period stay unchanged."""
    valid = F.when(F.col("owner").isNotNull(), F.col("valid_type")).otherwise(F.col("companyType"))
    return bars_in_periods(bars, periods).withColumn("companyType", valid).select(*BAR_FIELDS)


def company_type_history(bars: DataFrame, periods: DataFrame) -> DataFrame:
    """Each period with its number of bars, and of those stored with another company type."""
    differs = ~F.col("companyType").eqNullSafe(F.col("valid_type"))
    counts = (
        bars_in_periods(bars, periods)
        .where(F.col("owner").isNotNull())
        .groupBy("owner", F.col("valid_from").alias("since"))
        .agg(F.count(F.lit(1)).alias("bars"), F.count_if(differs).alias("restamped"))
    )
    same_period = (F.col("ticker") == F.col("owner")) & F.col("valid_from").eqNullSafe(F.col("since"))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return periods.join(counts, same_period, "left").select(
        "ticker", "valid_from", "valid_to", "company_type", number("bars"), number("restamped")
    )
