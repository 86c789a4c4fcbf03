"""Tickers whose prices move together.

Every ticker has to be compared with every other, over at most one return per trading day. Joining
returns by day would send each pair's days through a shuffle. Instead tickers are dealt into
groups, each pair of groups is one task, and only a ticker's best peers leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvault.operators.closes import daily_closes, each_day
from tickvault.session import checkpointed

PEERS = 5
#: Days on which both tickers need a return.
SHARED_DAYS = 20
#: Tickers of one group, on average. A task holds the returns of two groups.
TICKERS_PER_GROUP = 256


def correlations(own: np.ndarray, others: np.ndarray, shared_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of one ticker's returns with each row of ``others``, and the days both have.

    A missing return is NaN, and so is the correlation of tickers that can't be compared.
    """
    shared = ~np.isnan(own) & ~np.isnan(others)
    days = shared.sum(axis=1)
    sides = np.where(shared, own, np.nan), np.where(shared, others, np.nan)
    varies = days >= max(shared_days, 2)
    for side in sides:
        varies &= np.fmax.reduce(side, axis=1) > np.fmin.reduce(side, axis=1)
    count = np.maximum(days, 1)[:, None]
    x, y = (np.nan_to_num(side - np.nansum(side, axis=1, keepdims=True) / count) for side in sides)
    spread = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    return np.where(varies, (x * y).sum(axis=1) / np.where(varies, spread, 1), np.nan), days


def ticker_peers(bars: DataFrame, count: int = PEERS, shared_days: int = SHARED_DAYS) -> DataFrame:
    """For each ticker, the ``count`` others whose daily returns correlate most with its own.

    Two tickers are compared over the days on which both have a return. They need ``shared_days`` of them,
    and returns that vary on those days. Equal correlations rank by the peer's name.
    """
    change = (F.col("close") / F.lag("close").over(each_day()) - 1) * 100
    returns = daily_closes(bars).select("ticker", "day", change.alias("change")).where("change is not null")
    series = checkpointed(
        returns.groupBy("ticker").agg(F.collect_list(F.unix_date("day")).alias("days"), F.collect_list("change").alias("changes"))
    )
    groups = -(-series.count() // TICKERS_PER_GROUP) or 1

    def best_peers(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("ticker", ignore_index=True)
        days = np.unique(np.concatenate([*table["days"]]))
        rows = np.full((len(table), len(days)), np.nan)
        for row, dates, changes in zip(rows, table["days"], table["changes"]):
            row[np.searchsorted(days, dates)] = changes
        names, group = table["ticker"].to_numpy(), table["own"].to_numpy()
        one_group = table["first"][0] == table["second"][0]
        found = []
        for at, name in enumerate(names):
            others = np.flatnonzero((group != group[at]) | (one_group & (names != name)))
            values, shared = correlations(rows[at], rows[others], shared_days)
            best = np.argsort(-values, kind="stable")[:count]
            best = best[~np.isnan(values[best])]
            found += zip([name] * len(best), names[others[best]], values[best], shared[best])
        return pd.DataFrame(found, columns=["ticker", "peer", "correlation", "shared_days"])

    own = F.pmod(F.xxhash64("ticker"), F.lit(groups))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    best = (
        series.select("*", own.alias("own"), other.alias("other"))
        .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")})
        .groupBy("first", "second")
        .applyInPandas(best_peers, "ticker string, peer string, correlation double, shared_days long")
    )
    order = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("ticker", "rank", "peer", "correlation", "shared_days")
