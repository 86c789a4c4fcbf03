"""Joins against small dimension tables with a checked broadcast.

A side is broadcast only after measuring it: within ``max_rows`` rows and
``max_bytes`` bytes it is shipped to every task and the large side is never
shuffled; beyond either bound the join falls back to a shuffle join (which
adaptive execution may still split on skew). Dimensions here are per-ticker
tables (profiles, watchlist members), whose size follows the number of
listed companies, not the trade volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension shipped whole to every task: rows, and bytes of values.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Most bytes that a number, date or time takes.
VALUE_BYTES = 16


def row_bytes(df: DataFrame) -> Column:
    """Bytes of a row's values: text and binary by length, others by their largest width."""
    total = F.lit(0).cast("long")
    for field in df.schema.fields:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            total = total + F.coalesce(F.octet_length(column), F.lit(0))
        else:
            total = total + VALUE_BYTES
    return total


def checked_broadcast(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES
) -> DataFrame:
    """``small`` with a broadcast hint if it is within both bounds.

    One aggregate over at most ``max_rows + 1`` rows measures it; only two
    numbers reach the driver.
    """
    size = small.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes(small)), F.lit(0)).alias("bytes")
    ).first()
    if size["rows"] <= max_rows and size["bytes"] <= max_bytes:
        return F.broadcast(small)
    return small


def join_dimension(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join a large table with a dimension, broadcasting it when small enough."""
    return big.join(checked_broadcast(small, max_rows, max_bytes), on, how)
