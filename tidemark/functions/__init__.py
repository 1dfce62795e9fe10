"""Scalar helpers: log positions, stamps and whole tables."""

from tidemark.functions.lsn import format_lsn, lsn_from_text, lsn_lit, lsn_text, parse_lsn
from tidemark.functions.rows import union_all
from tidemark.functions.stamps import (
    EMPTY_TABLE_WATERMARK,
    WATERMARK_FORMAT,
    parse_watermark,
    seconds_between,
    stamp_lit,
    truncate_to_millis,
    utc_now,
    watermark_text,
)

__all__ = [
    "EMPTY_TABLE_WATERMARK",
    "WATERMARK_FORMAT",
    "format_lsn",
    "lsn_from_text",
    "lsn_lit",
    "lsn_text",
    "parse_lsn",
    "parse_watermark",
    "seconds_between",
    "stamp_lit",
    "truncate_to_millis",
    "union_all",
    "utc_now",
    "watermark_text",
]
