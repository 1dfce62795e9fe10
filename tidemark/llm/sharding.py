"""Deal a table into equal shards in a reproducible random order.

Every row gets a global number, a keyed permutation of those numbers shuffles them, and the
permuted number tells both the shard and the place within it.  The permutation is a Feistel
network, which computes each number's image on its own: no row has to be moved or compared
with another to know where it belongs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.shared import settle

#: Rows are numbered within this many buckets side by side.
BUCKETS = 4096
ROUNDS = 6
#: Longest walk back into the range, see :func:`permuted`.
WALK = 64


def number_rows(df: DataFrame, *keys: Column) -> tuple[DataFrame, int]:
    """Add ``row_number``, from 0 without gaps, and return the row count with it.

    The numbers depend on the values of ``keys`` alone, not on how the table is stored;
    rows with equal keys are interchangeable.  Rows are numbered within hashed buckets,
    each of which starts where the one before it ends, so that no task sorts the table.
    """
    bucketed = df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)))
    counts = settle(bucketed.groupBy("bucket").agg(F.count("*").alias("rows")), "bucket-rows")
    before = F.sum("rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(*keys)) - 1
    numbered = (
        bucketed.withColumn("place", place)
        .join(starts, "bucket")
        .withColumn("row_number", F.col("start") + F.col("place"))
        .drop("bucket", "place", "start")
    )
    return numbered, counts.agg(F.sum("rows")).first()[0] or 0


def permuted(number: Column, n: int, seed: int) -> Column:
    """The image of ``number`` under a permutation of 0 to ``n - 1`` chosen by ``seed``.

    The number is split into two digits, and each round adds a hash of one digit to the
    other.  The digits span a range that is less than its own square root larger than ``n``.
    A number whose image falls outside ``n`` is sent on until it is back inside.  A walk
    outside visits each of those few numbers once at most, so ``WALK`` steps are always
    enough for ``n`` up to ``WALK`` squared; beyond it, each further step stays outside
    with a chance below 1 in ``WALK``.
    """
    low = max(1, math.isqrt(max(n - 1, 0)) + 1)
    high = max(1, -(-n // low))

    def shuffled(x: Column) -> Column:
        def turn(digits: Column, i: Column) -> Column:
            a, b = digits["a"], digits["b"]
            even = i % 2 == 0
            return F.struct(
                F.when(even, F.pmod(a + F.pmod(F.xxhash64(F.lit(seed), i, b), F.lit(low)), F.lit(low)))
                .otherwise(a)
                .alias("a"),
                F.when(~even, F.pmod(b + F.pmod(F.xxhash64(F.lit(seed), i, a), F.lit(high)), F.lit(high)))
                .otherwise(b)
                .alias("b"),
            )

        start = F.struct((x % low).cast("long").alias("a"), F.floor(x / low).cast("long").alias("b"))
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda digits: digits["b"] * low + digits["a"]
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALK)), shuffled(number), lambda x, _: F.when(x < n, x).otherwise(shuffled(x))
    )


def shard(df: DataFrame, shards: int, *keys: Column, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (from 0 without gaps within a shard).

    Shards differ by one row at most.  ``df`` must not hold columns named ``bucket``,
    ``rows``, ``start``, ``place``, ``row_number``, ``image``, ``shard`` or ``slot``; pack
    foreign columns into a struct first.  NULL keys are values like any other, and equal
    rows get places of their own.  An empty table stays empty.
    """
    numbered, n = number_rows(df, *keys)
    return (
        numbered.withColumn("image", permuted(F.col("row_number"), n, seed))
        .withColumn("shard", (F.col("image") % shards).cast("int"))
        .withColumn("slot", F.floor(F.col("image") / shards).cast("long"))
        .drop("row_number", "image")
    )
