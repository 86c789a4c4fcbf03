"""Wire-time parsing and rendering.

Feed times are exchange wall-clock text ``yyyy-MM-dd HH:mm:ss`` with no zone.
They are parsed to ``TIMESTAMP_NTZ`` so no session time zone or daylight-saving
rule can shift them, and rendered back by casting, not ``date_format``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a wire time: four-digit year, then two-digit fields.
WIRE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_wire_time(text: Column | str) -> Column:
    """Text in exact ``yyyy-MM-dd HH:mm:ss`` form to a zone-less timestamp.

    Text of any other shape, and impossible dates such as February 30, give
    null instead of an error. The shape check keeps looser forms that a plain
    cast would accept (a bare date, a ``T`` separator) out.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def render_wire_time(ts: Column | str) -> Column:
    """A zone-less timestamp as the 19-character wire text (null stays null)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(ts.cast("string"), 1, 19)


def week_monday(ts: Column | str) -> Column:
    """Date of the Monday starting the timestamp's Monday-to-Sunday week.

    Computed from the calendar date alone (``dayofweek`` is 1 on Sunday),
    so no time zone takes part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def minute_start(ts: Column | str) -> Column:
    """A zone-less timestamp truncated to its minute, still zone-less.

    Built from the timestamp's own fields; ``date_trunc`` would pass through
    the session time zone and return a zoned timestamp.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 to a zone-less timestamp, read as UTC.

    Built from the date and the clock fields, so no session time zone or
    daylight-saving rule takes part.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def event_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the instant with the same UTC wall clock.

    Streaming watermarks need a zoned timestamp; this conversion never
    shifts a wall-clock time that a session zone's DST change skips.
    """
    return F.timestamp_seconds(epoch_seconds(ts))
