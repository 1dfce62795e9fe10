"""Source-to-target comparison by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Reconcile labels, in report order.
LABELS = ("equal", "different", "missing", "extra")


def _compare(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    keys = list(keys)
    payload = [c for c in source.columns if c not in keys]
    s = source.withColumn("_in_source", F.lit(True)).alias("s")
    t = target.select(*source.columns).withColumn("_in_target", F.lit(True)).alias("t")
    joined = s.join(t, keys, "full_outer")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    label = (
        F.when(F.col("s._in_source").isNull(), "extra")
        .when(F.col("t._in_target").isNull(), "missing")
        .when(same, "equal")
        .otherwise("different")
    )
    return joined, label


def reconcile(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    modified_col: str = "ModifiedDate",
) -> DataFrame:
    """Label each key of either table ``equal``, ``different``, ``missing`` or ``extra``.

    ``equal``: both hold the key and every other column matches (NULL equals NULL,
    text exactly, decimals and stamps by value); ``missing``: only the source holds it;
    ``extra``: only the target.  One full outer join on the key.  Columns: the keys,
    ``label``, ``src_modified`` and ``tgt_modified``.
    """
    joined, label = _compare(source, target, keys)
    return joined.select(
        *keys,
        label.alias("label"),
        F.col(f"s.{modified_col}").alias("src_modified"),
        F.col(f"t.{modified_col}").alias("tgt_modified"),
    )


def label_counts(labelled: DataFrame, label_col: str = "label") -> DataFrame:
    """``(label, keys)`` for all four labels, zero included, from labelled keys.

    One aggregate with a conditional count per label, then ``stack``: no join with a
    label list and no shuffle beyond the final single-row merge.
    """
    agg = labelled.agg(*[F.count_if(F.col(label_col) == lab).alias(lab) for lab in LABELS])
    pairs = ", ".join(f"'{lab}', `{lab}`" for lab in LABELS)
    return agg.select(F.expr(f"stack({len(LABELS)}, {pairs}) as (label, keys)"))


def reconcile_counts(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts of the four labels between two tables."""
    joined, label = _compare(source, target, keys)
    return label_counts(joined.select(label.alias("label")))


def sample_keys(key: Column | str, fraction: float, seed: int = 17) -> Column:
    """A Bernoulli key sample: true for about ``fraction`` of key values.

    The decision hashes the key alone, so a key is sampled on both sides of a
    comparison or neither, independently of its values.
    """
    c = F.col(key) if isinstance(key, str) else key
    buckets = 1 << 30
    return F.pmod(F.xxhash64(F.lit(seed), c), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))


def sampled_reconcile_counts(
    source: DataFrame, target: DataFrame, key: str, fraction: float, seed: int = 17
) -> DataFrame:
    """Estimated label counts from a hashed key sample: sampled count / fraction.

    The sample filter runs on both sides before the join, so only about ``fraction``
    of each table is shuffled.
    """
    s = source.where(sample_keys(key, fraction, seed))
    t = target.where(sample_keys(key, fraction, seed))
    counts = reconcile_counts(s, t, [key])
    return counts.select("label", (F.col("keys") / F.lit(fraction)).alias("est_keys"))


def table_totals(df: DataFrame, key: str, modified_col: str, amount_col: str | None) -> DataFrame:
    """Rows, distinct non-NULL keys, latest stamp and exact money total of one table."""
    amount = F.sum(amount_col).cast("decimal(24,2)") if amount_col else F.lit(None).cast("decimal(24,2)")
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("keys"),
        F.max(modified_col).alias("max_modified"),
        amount.alias("amount"),
    )
