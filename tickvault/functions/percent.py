"""Percentage ratios of the metrics row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_of(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator * 100`` rounded half away from zero.

    Division happens first, then the multiplication, then rounding, all in
    double. Spark rounds a double through its shortest decimal text, so
    1949 / 20000 * 100 gives 9.75. A zero or null denominator gives null
    rather than an error.
    """
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")) * 100, digits)


def growth(first_open: Column | str = "first_open_value", end_open: Column | str = "end_open_value") -> Column:
    """Percent change from the first open to the last open, 2 decimals."""
    first_open = F.col(first_open) if isinstance(first_open, str) else first_open
    end_open = F.col(end_open) if isinstance(end_open, str) else end_open
    return percent_of(end_open - first_open, first_open)


def price_range_percent(
    max_high: Column | str = "max_high",
    min_low: Column | str = "min_low",
    first_open: Column | str = "first_open_value",
) -> Column:
    """High-to-low range as a percent of the first open, 2 decimals."""
    max_high = F.col(max_high) if isinstance(max_high, str) else max_high
    min_low = F.col(min_low) if isinstance(min_low, str) else min_low
    first_open = F.col(first_open) if isinstance(first_open, str) else first_open
    return percent_of(max_high - min_low, first_open)
