"""High-water-mark operators for stamp-based incremental loads.

The stored watermark is the upper bound of the last loaded window; the next window
is ``(stored, newest stamp]``.  Bounds keep the column's full precision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stamps import EMPTY_TABLE_WATERMARK, stamp_lit, watermark_text


def watermark_window(df: DataFrame, column: str, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Rows with ``lo < column <= hi``; a ``None`` bound leaves that side open.

    Bounds are literals so the filter reaches the parquet scan; apply it before any
    cast of the column, which would stop the pushdown.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) > stamp_lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= stamp_lit(hi))
    return df.where(cond)


def high_watermark(df: DataFrame, column: str) -> DataFrame:
    """One row, ``NewWatermark``: the newest stamp, or 1900-01-01 for an empty table."""
    return df.agg(F.coalesce(F.max(column), stamp_lit(EMPTY_TABLE_WATERMARK)).alias("NewWatermark"))


def high_watermark_value(df: DataFrame, column: str) -> dt.datetime:
    """The upper bound of the next window, fetched as one value."""
    return high_watermark(df, column).first()["NewWatermark"]


def watermark_report(df: DataFrame, column: str) -> DataFrame:
    """One row, ``LastWatermark``: the newest stamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text, NULL when empty."""
    return df.agg(watermark_text(F.max(column)).alias("LastWatermark"))
