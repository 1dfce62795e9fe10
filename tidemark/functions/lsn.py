"""Log positions (LSNs).

A position is 10 bytes, ordered as an unsigned big-endian number; Spark orders
``binary`` values the same way, so positions are compared directly as binary and
filters on them reach the parquet scan.  The checkpoint table stores a position as
text: ``0x`` followed by 20 upper-case hex digits.  80 bits do not fit a ``bigint``,
so positions are never converted to integers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LSN_BYTES = 10
_TEXT_RE = re.compile(r"0[xX]([0-9a-fA-F]{1,20})")


def lsn_text(col: Column | str) -> Column:
    """Binary position → ``0x`` + 20 upper-case hex digits (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.lpad(F.hex(c), 2 * LSN_BYTES, "0")))


def lsn_from_text(col: Column | str) -> Column:
    """``0x…`` text → 10-byte binary position, as a column expression."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unhex(F.lpad(F.substring(c, 3, 2 * LSN_BYTES), 2 * LSN_BYTES, "0"))


def parse_lsn(text: str | None) -> bytes | None:
    """Checkpoint text → 10 bytes.  Raises on malformed text; NULL stays None."""
    if text is None:
        return None
    m = _TEXT_RE.fullmatch(text.strip())
    if not m:
        raise ValueError(f"not a log position: {text!r}")
    return bytes.fromhex(m.group(1).rjust(2 * LSN_BYTES, "0"))


def format_lsn(value: bytes | bytearray | None) -> str | None:
    """10 bytes → checkpoint text."""
    if value is None:
        return None
    return "0x" + bytes(value).hex().upper().rjust(2 * LSN_BYTES, "0")


def lsn_lit(value: bytes | bytearray | str | None) -> Column:
    """A literal position from bytes or checkpoint text."""
    if isinstance(value, str):
        value = parse_lsn(value)
    if value is None:
        return F.lit(None).cast("binary")
    return F.lit(bytearray(value))
