"""Watchlists and ticker selection.

A watchlist is a hand-kept basket of symbols. Entries may be typed in lower
case, carry stray spaces or appear twice; membership trims and upper-cases
them and counts each symbol once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.operators.joins import join_dimension


def watchlist_members(watchlists: DataFrame, list_name: str, as_of: dt.date | None = None) -> DataFrame:
    """Distinct normalised symbols of one list.

    With ``as_of``, only entries added on or before it and not removed by
    then count (``removed_on`` null or later); without it dates are ignored.
    """
    rows = watchlists.where(F.col("list_name") == F.lit(list_name))
    if as_of is not None:
        day = F.lit(as_of.isoformat()).cast("date")
        rows = rows.where(
            (F.col("added_on") <= day) & (F.col("removed_on").isNull() | (F.col("removed_on") > day))
        )
    return rows.select(F.upper(F.trim(F.col("ticker"))).alias("ticker")).distinct()


def ticker_universe(df: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ticker is a member; each row kept once.

    A left semi join never multiplies rows, whatever the number of matching
    list entries, and leaves the rows unchanged.
    """
    return join_dimension(df, members, "ticker", "left_semi").select(*df.columns)
