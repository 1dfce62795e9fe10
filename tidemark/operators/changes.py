"""Change-log operators.

A change log holds one row per captured change: ``lsn`` (the commit's position),
``seq`` (order within the commit), ``op`` and ``commit_ts``, followed by a row image.

Operation codes: 1 delete (image before the delete), 2 insert, 3 image before an
update, 4 image after it.  Rows equal in ``(lsn, seq, op)`` are copies of one change
(logs are delivered at least once), so every count here is of distinct changes and
every netting step is insensitive to copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lsn import lsn_lit, lsn_text
from tidemark.spec import TAG

OP_DELETE = 1
OP_INSERT = 2
OP_UPDATE_BEFORE = 3
OP_UPDATE_AFTER = 4

#: Columns that identify one change; rows equal in these are copies.
CHANGE_ID = ("lsn", "seq", "op")
#: Columns a log adds in front of the row image.
LOG_COLUMNS = ("lsn", "seq", "op", "commit_ts")

#: Readable names of the operation codes, for inspection.
OPERATION_NAMES = {1: "delete", 2: "insert", 3: "update_before", 4: "update_after"}


def image_columns(log: DataFrame) -> list[str]:
    """The row-image columns of a log, in order."""
    return [c for c in log.columns if c not in LOG_COLUMNS]


def distinct_changes(log: DataFrame) -> DataFrame:
    """One row per change: copies (equal ``lsn``, ``seq``, ``op``) collapse.

    A hash aggregate on the three columns, combined map-side before the shuffle.
    """
    return log.dropDuplicates(list(CHANGE_ID))


def lsn_window(log: DataFrame, lo=None, hi=None, column: str = "lsn") -> DataFrame:
    """Changes with ``lo < lsn <= hi``.

    Bounds are bytes or checkpoint text (``0x…``); ``None`` leaves that side open.  The
    strict lower bound means a stored position is never applied twice.  Both bounds are
    literals, so the filter reaches the parquet scan.
    """
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(column) > lsn_lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= lsn_lit(hi))
    return log.where(cond)


def operation_tag(op: Column | str = "op") -> Column:
    """Code → staging tag: 1 ``D``, 2 ``I``, 4 ``U``; any other code gives NULL."""
    c = F.col(op) if isinstance(op, str) else op
    return F.when(c == OP_DELETE, "D").when(c == OP_INSERT, "I").when(c == OP_UPDATE_AFTER, "U")


def operation_name(op: Column | str = "op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    expr = None
    for code, name in OPERATION_NAMES.items():
        expr = F.when(c == code, name) if expr is None else expr.when(c == code, name)
    return expr


def decode_operation(log: DataFrame, lo=None, hi=None) -> DataFrame:
    """Every distinct change in the window except update before-images, tagged, unnetted.

    Columns: ``CDC_Operation``, ``lsn_text``, ``seq``, then the row image.
    """
    rows = distinct_changes(lsn_window(log, lo, hi)).where(F.col("op") != OP_UPDATE_BEFORE)
    return rows.select(
        operation_tag("op").alias(TAG),
        lsn_text("lsn").alias("lsn_text"),
        "seq",
        *image_columns(log),
    )


def net_tag(first: Column, last: Column, keep_cancelled: bool = False) -> Column:
    """The net operation of a key from the codes of its first and last change; see :func:`net_changes`."""
    began_absent = first == OP_INSERT
    began_present = first.isin(OP_DELETE, OP_UPDATE_AFTER)
    ends_present = last.isin(OP_INSERT, OP_UPDATE_AFTER)
    ends_absent = last == OP_DELETE
    tag = (
        F.when(began_absent & ends_present, "I")
        .when(began_present & ends_present, "U")
        .when(began_present & ends_absent, "D")
    )
    return tag.when(began_absent & ends_absent, "D") if keep_cancelled else tag


def net_changes(
    log: DataFrame,
    keys: Sequence[str],
    lo=None,
    hi=None,
    keep_cancelled: bool = False,
) -> DataFrame:
    """Collapse each key's changes in ``(lo, hi]`` to at most one tagged row.

    Changes are ordered by ``(lsn, seq, op)``; update before-images (code 3) and unknown
    codes are ignored.  With the first and last remaining change of a key:

    ==================  ==================  ======================================
    first               last                result
    ==================  ==================  ======================================
    insert              insert or update    ``I`` with the last image
    insert              delete              nothing (``D`` with ``keep_cancelled``)
    update or delete    insert or update    ``U`` with the last image
    update or delete    delete              ``D`` with the deleted image
    ==================  ==================  ======================================

    One grouped aggregate on the key: partial aggregation runs before the shuffle, so a
    hot key reaches its reducer as one row per map task, and copies of a change need no
    separate pass because the first and last change are the same for every copy.
    The result is at most one row per key: ``CDC_Operation`` then the image columns.
    """
    keys = list(keys)
    image = image_columns(log)
    payload = [c for c in image if c not in keys]
    position = F.struct("lsn", "seq", "op")
    rows = lsn_window(log, lo, hi).where(F.col("op").isin(OP_DELETE, OP_INSERT, OP_UPDATE_AFTER))
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    last_image = F.struct(*[F.col(c) for c in payload], F.col("op").alias("_last_op"))
    netted = rows.groupBy(*keys).agg(
        F.min_by("op", position).alias("_first_op"),
        F.max_by(last_image, position).alias("_last"),
    )
    tag = net_tag(F.col("_first_op"), F.col("_last._last_op"), keep_cancelled)
    return (
        netted.select(tag.alias(TAG), *keys, *[F.col(f"_last.{c}").alias(c) for c in payload])
        .where(F.col(TAG).isNotNull())
        .select(TAG, *image)
    )


def change_history(log: DataFrame) -> DataFrame:
    """The raw log newest first: one row per distinct change, every code, with its name.

    ``lsn_text`` is fixed-width upper-case hex, so sorting the text is sorting the
    position; the sort is a range-partitioned global sort.
    """
    rows = distinct_changes(log)
    return rows.select(
        lsn_text("lsn").alias("lsn_text"),
        "seq",
        "op",
        operation_name("op").alias("operation"),
        "commit_ts",
        *image_columns(log),
    ).orderBy(F.col("lsn_text").desc(), F.col("seq").desc(), F.col("op").desc())


def capture_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows that turn ``before`` into ``after``.

    A key only in ``after`` gives code 2 with the after image; only in ``before`` code 1
    with the before image; in both with any other column different (NULL equal to NULL)
    codes 3 and 4 with both images.  One full outer join on the key; each joined row
    emits its zero, one or two change rows through ``inline`` rather than a union, so
    both tables are read and shuffled once.
    """
    keys = list(keys)
    columns = before.columns
    payload = [c for c in columns if c not in keys]
    b = before.withColumn("_in_before", F.lit(True)).alias("b")
    a = after.select(*columns).withColumn("_in_after", F.lit(True)).alias("a")
    joined = b.join(a, keys, "full_outer")
    only_after = F.col("b._in_before").isNull()
    only_before = F.col("a._in_after").isNull()
    differs = F.lit(False)
    for c in payload:
        differs = differs | ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    both_differ = F.col("b._in_before") & F.col("a._in_after") & differs

    def image(side: str, op: int) -> Column:
        return F.struct(
            F.lit(op).alias("op"),
            *[F.col(k) for k in keys],
            *[F.col(f"{side}.{c}").alias(c) for c in payload],
        )

    emitted = F.array_compact(
        F.array(
            F.when(only_after, image("a", OP_INSERT)),
            F.when(only_before, image("b", OP_DELETE)),
            F.when(both_differ, image("b", OP_UPDATE_BEFORE)),
            F.when(both_differ, image("a", OP_UPDATE_AFTER)),
        )
    )
    return joined.select(F.explode(emitted).alias("c")).select("c.*").select("op", *columns)
