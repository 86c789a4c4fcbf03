"""Column expressions: wire time, percentages and JSON payload codecs."""

from tickvault.functions.percent import growth, percent_of, price_range_percent
from tickvault.functions.timefmt import parse_wire_time, render_wire_time, week_monday

__all__ = [
    "growth",
    "percent_of",
    "price_range_percent",
    "parse_wire_time",
    "render_wire_time",
    "week_monday",
]
