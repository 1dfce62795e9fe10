"""Constraint checks the files do not enforce.

Spark's file readers drop NOT NULL and parquet has no key, CHECK or foreign-key
constraints, so each declared rule is a job that lists its violations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.plans.store import settled
from tidemark.spec import ForeignKey, TableSpec

VALUE_TYPE = T.DecimalType(14, 2)


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by two or more rows.

    Columns: the key columns, ``row_count`` (rows holding the value) and
    ``distinct_rows`` (how many different rows they are, NULLs equal).

    First a grouped count over the key columns alone (a narrow shuffle, combined
    map-side), whose few offenders are written out; only their rows are then fetched, by a
    null-safe semi join, and de-duplicated, so the full rows of a healthy table are never
    shuffled.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    offenders = settled(counts.where((F.col("row_count") > 1) | null_key), "repeated-keys")
    rows = df.join(offenders, _null_safe_on(df, offenders, keys), "left_semi")
    distinct_rows = rows.distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_rows"))
    return offenders.join(distinct_rows, _null_safe_on(offenders, distinct_rows, keys), "inner").select(
        *[offenders[k] for k in keys], "row_count", "distinct_rows"
    )


def check_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break a NOT NULL rule or a length limit: ``(key_value, rule)``.

    One scan: each row builds the array of rules it breaks, which is exploded; rules
    read ``not_null:<column>`` or ``max_length:<column>``.  Length counts characters,
    blanks included.  Repeated rows give one row.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.not_null]
    rules += [F.when(F.length(c) > n, F.lit(f"max_length:{c}")) for c, n in spec.max_lengths.items()]
    return (
        df.select(F.col(spec.key).alias("key_value"), F.explode(F.array_compact(F.array(*rules))).alias("rule"))
        .distinct()
    )


def check_ranges(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows that break a CHECK rule: ``(key_value, rule, value)``.

    A rule whose result is NULL passes, as in standard SQL.  ``value`` is the checked
    column as ``decimal(14,2)``.  Repeated rows give one row.
    """
    if not spec.checks:
        schema = "key_value bigint, rule string, value decimal(14,2)"
        return df.sparkSession.createDataFrame([], schema)
    broken = [
        F.when(
            ~F.coalesce(F.expr(ck.predicate), F.lit(True)),
            F.struct(F.lit(ck.name).alias("rule"), F.col(ck.column).cast(VALUE_TYPE).alias("value")),
        )
        for ck in spec.checks
    ]
    return (
        df.select(F.col(spec.key).alias("key_value"), F.explode(F.array_compact(F.array(*broken))).alias("b"))
        .select("key_value", "b.rule", "b.value")
        .distinct()
    )


def check_foreign_key(child: DataFrame, child_key: str, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Child rows whose parent is missing: ``(constraint_name, child_key, parent_key)``.

    A NULL child value is no violation.  The distinct referenced values are found first
    (aggregated map-side, so a parent referenced by a third of all children costs one
    row per task), anti-joined with the parent keys, and only then joined back to the
    children.  The missing parents are written out first, so that Spark knows how few they
    are and does not shuffle the children.  Repeated child rows give one row.
    """
    refs = child.where(F.col(fk.column).isNotNull()).select(F.col(fk.column).alias("parent_key")).distinct()
    parents = parent.select(F.col(fk.parent_column).alias("parent_key"))
    missing = settled(refs.join(parents, "parent_key", "left_anti"), "missing-parents")
    orphans = child.select(F.col(child_key).alias("child_key"), F.col(fk.column).alias("parent_key")).join(
        missing, "parent_key", "left_semi"
    )
    return orphans.select(F.lit(fk.name).alias("constraint_name"), "child_key", "parent_key").distinct()


def split_conflicts(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats, then separate keys that still hold different rows.

    Returns ``(kept, set_aside)``: ``kept`` has one row per key; ``set_aside`` holds every
    original row (copies included) of keys with two or more different rows, and of a
    NULL key, which cannot be loaded.

    Only keys held by several rows need a full-row comparison, so those keys are found
    first by a count over the key columns alone (combined map-side).  Rows of every
    other key pass straight through an anti join with that set, which is small when
    repeats are rare and then broadcast; only the repeated keys' rows are de-duplicated
    over all columns, so the full table is never shuffled by row.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    repeated = settled(counts.where((F.col("n") > 1) | null_key).select(*keys), "repeated-keys")
    single = df.join(repeated, _null_safe_on(df, repeated, keys), "left_anti")
    several = df.join(repeated, _null_safe_on(df, repeated, keys), "left_semi")
    unique = several.distinct()
    conflicts = (
        unique.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("variants"))
        .where((F.col("variants") > 1) | null_key)
        .select(*keys)
    )
    aside = several.join(conflicts, _null_safe_on(several, conflicts, keys), "left_semi")
    collapsed = unique.join(conflicts, _null_safe_on(unique, conflicts, keys), "left_anti")
    return single.unionByName(collapsed), aside
