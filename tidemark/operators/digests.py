"""Compare tables by checksums first, and row by row only where these differ.

A row's hash covers every column, NULLs included.  Hashes are added up per range of keys, so
the order of rows does not matter, and two copies of a table can be compared by a few
thousand small rows.  :func:`row_hashes` keeps the hashes themselves, to find the changed keys
of a table later without its old contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.reconcile import LABELS, reconcile
from tidemark.plans.store import settled
from tidemark.spec import TAG

#: Most ranges that a table's keys are cut into.
RANGES = 4_096


def row_hash(columns: Sequence[str]) -> Column:
    """A hash of all columns; a NULL counts with its place, so it cannot move to another column unseen."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def unequal_ranges(source: DataFrame, target: DataFrame, key: str, ranges: int = RANGES) -> tuple[DataFrame, DataFrame, int]:
    """The rows of both tables that lie in key ranges whose checksums differ, and the rows of one side in all others.

    ``key`` is a whole-number column without NULLs; both tables have the columns of ``source``.
    Each table is read once for the checksums, with one small row per range shuffled.  What
    comes back reads only the stretch of keys that spans the unequal ranges.
    """
    columns = source.columns
    bounds = source.select(key).union(target.select(key)).agg(F.min(key), F.max(key)).first()
    low, high = bounds[0] or 0, bounds[1] or 0
    width = (high - low) // ranges + 1
    place = F.floor((F.col(key) - low) / width).alias("_range")

    def digests(df: DataFrame, side: str) -> DataFrame:
        hashed = df.select(place, row_hash(columns).alias("h"))
        # Two halves, as the sum of whole hashes would leave the range of a long.
        halves = F.struct(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned("h", 32))
        )
        return hashed.groupBy("_range").agg(halves.alias(side))

    both = settled(digests(source, "s").join(digests(target, "t"), "_range", "full_outer"), "digests")
    same = F.col("s").eqNullSafe(F.col("t"))
    unequal = both.where(~same).select("_range")
    first, last, equal_rows = both.agg(
        F.min(F.when(~same, F.col("_range"))), F.max(F.when(~same, F.col("_range"))), F.coalesce(F.sum(F.when(same, F.col("s.rows"))), F.lit(0))
    ).first()

    def within(df: DataFrame) -> DataFrame:
        if first is None:
            return df.limit(0)
        near = df.select(*columns).where(F.col(key).between(low + first * width, low + (last + 1) * width - 1))
        return near.withColumn("_range", place).join(F.broadcast(unequal), "_range", "left_semi").select(*columns)

    return within(source), within(target), int(equal_rows)


def reconcile_counts_by_digests(source: DataFrame, target: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """Keys per label, as :func:`tidemark.operators.reconcile.reconcile_counts` gives them; one row per key on either side."""
    mine, theirs, equal = unequal_ranges(source, target, key, ranges)
    label = F.col("label")
    found = reconcile(mine, theirs, [key], modified_col=key).agg(*[F.count_if(label == name).alias(name) for name in LABELS])
    pairs = ", ".join(f"'{name}', {name}{f' + {equal}' if name == 'equal' else ''}" for name in LABELS)
    return found.selectExpr(f"stack({len(LABELS)}, {pairs}) AS (label, keys)")


def corrections(source: DataFrame, target: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """The tagged rows that make ``target`` equal to ``source``: inserts, updates, and deletes with the row to remove."""
    columns = source.columns
    mine, theirs, _ = unequal_ranges(source, target, key, ranges)
    s = mine.select(key, F.struct(*columns).alias("_source"))
    t = theirs.select(key, F.struct(*columns).alias("_target"))
    tag = F.when(F.col("_target").isNull(), "I").when(F.col("_source").isNull(), "D").otherwise("U")
    return (
        s.join(t, key, "full_outer")
        .where(~F.col("_source").eqNullSafe(F.col("_target")))
        .select(tag.alias(TAG), F.coalesce("_source", "_target").alias("_row"))
        .select(TAG, "_row.*")
    )


def row_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys and ``row_hash`` of every row: what :func:`changed_keys` needs of a table's old state."""
    return df.select(*keys, row_hash(df.columns).alias("row_hash"))


def changed_keys(stored: DataFrame, now: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys whose row came, changed or went since ``stored`` was taken: the keys and the tag I, U or D.

    Finds the same keys as :func:`tidemark.operators.changes.capture_changes`, but reads only a
    key and a hash of the old state instead of its rows.
    """
    before, after = stored.withColumnRenamed("row_hash", "_old"), row_hashes(now, keys).withColumnRenamed("row_hash", "_new")
    tag = F.when(F.col("_old").isNull(), "I").when(F.col("_new").isNull(), "D").when(F.col("_old") != F.col("_new"), "U")
    return before.join(after, list(keys), "full_outer").select(*keys, tag.alias(TAG)).where(F.col(TAG).isNotNull())
