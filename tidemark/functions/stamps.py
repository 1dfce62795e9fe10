"""Stamps and watermark text.

Stamps are ``timestamp_ntz`` holding UTC wall time.  Watermarks keep the column's full
precision; the text form (``yyyy-MM-dd HH:mm:ss.SSS``) is for reports and for values
typed in by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text layout of a watermark: date, 24-hour time, milliseconds.
WATERMARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

#: Upper bound used for an empty table, so that the next window starts from the beginning.
EMPTY_TABLE_WATERMARK = dt.datetime(1900, 1, 1)


def watermark_text(col: Column | str) -> Column:
    """Stamp → ``yyyy-MM-dd HH:mm:ss.SSS``; digits below a millisecond are cut off."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, WATERMARK_FORMAT)


def parse_watermark(text: str | None) -> dt.datetime | None:
    """``yyyy-MM-dd HH:mm:ss[.fff…]`` → naive datetime."""
    if text is None:
        return None
    return dt.datetime.fromisoformat(text.strip().replace("T", " "))


def stamp_lit(value: dt.datetime | None) -> Column:
    """A ``timestamp_ntz`` literal (naive datetimes are taken as wall time)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    # Text → timestamp_ntz is zone-free, unlike a Python datetime literal.
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with the fraction kept; independent of the session time zone."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1_000_000.0)


def truncate_to_millis(col: Column | str) -> Column:
    """A ``timestamp_ntz`` cut to whole milliseconds, without passing through a time zone.

    ``date_trunc`` converts through the session zone and moves wall times that fall in a
    daylight-saving gap, so the stamp is rebuilt from its fields instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    seconds = F.extract(F.lit("SECOND"), c)
    millis = (F.floor(seconds * 1000) / 1000).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), millis)


def utc_now() -> dt.datetime:
    """The run time: current UTC wall time at millisecond precision."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)
