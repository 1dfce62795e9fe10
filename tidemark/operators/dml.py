"""Row edits on a table held as a DataFrame: insert, update with stamping, delete.

Each returns the whole edited table; the caller writes it to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stamps import stamp_lit
from tidemark.operators.merge import KeyCollision, require_unique_keys
from tidemark.spec import TableSpec


def _as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return stamp_lit(value)
    return F.lit(value)


def _as_condition(where: Column | str) -> Column:
    return F.expr(where) if isinstance(where, str) else where


def default_modified(rows: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Give rows that lack the stamp column the run time; a supplied column is kept as is."""
    if spec.modified_col in rows.columns:
        return rows
    return rows.withColumn(spec.modified_col, stamp_lit(now))


def insert_rows(table: DataFrame, rows: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """``table`` plus ``rows``; fails, changing nothing, if a new key exists or repeats.

    The collision test is a semi join of the new keys against the table's key column,
    and at most five colliding keys reach the driver.
    """
    keys = list(spec.keys)
    new = default_modified(rows, spec, now).select(*[F.col(c).cast(spec.type_of(c)) for c in spec.columns])
    require_unique_keys(new, keys, "rows to insert")
    clash = new.select(*keys).join(table.select(*keys), keys, "left_semi").limit(5).collect()
    if clash:
        raise KeyCollision(f"keys already in {spec.name}: {[tuple(r) for r in clash]}")
    return table.select(*spec.columns).unionByName(new)


def update_rows(
    table: DataFrame,
    where: Column | str,
    assignments: Mapping[str, object],
    spec: TableSpec,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Set ``assignments`` on rows matching ``where`` and stamp them.

    Every expression sees the row before the update (one ``select``).  A row whose
    condition is NULL is not matched.  Matched rows get ``ModifiedDate = now`` unless
    the update assigns that column itself, even when no value changes, as an update
    trigger would; ``now=None`` skips stamping.
    """
    hit = F.coalesce(_as_condition(where), F.lit(False))
    sets = {c: _as_column(v) for c, v in assignments.items()}
    unknown = set(sets) - set(spec.columns)
    if unknown:
        raise KeyError(f"{spec.name} has no column {sorted(unknown)}")
    if now is not None and spec.modified_col not in sets:
        sets[spec.modified_col] = stamp_lit(now)
    return table.select(
        *[
            (F.when(hit, sets[c].cast(spec.type_of(c))).otherwise(F.col(c)) if c in sets else F.col(c)).alias(c)
            for c in table.columns
        ]
    )


def touch_modified(
    table: DataFrame,
    updated_keys: DataFrame,
    assigned_columns: Sequence[str],
    spec: TableSpec,
    now: dt.datetime,
) -> DataFrame:
    """Stamp rows whose keys were updated, unless the update assigned the stamp itself.

    The updated keys are de-duplicated and left-joined on the key.
    """
    if spec.modified_col in assigned_columns:
        return table
    keys = list(spec.keys)
    hits = updated_keys.select(*keys).distinct().withColumn("_touched", F.lit(True))
    joined = table.join(hits, keys, "left")
    stamp = F.when(F.col("_touched"), stamp_lit(now)).otherwise(F.col(spec.modified_col))
    return joined.select(*[(stamp if c == spec.modified_col else F.col(c)).alias(c) for c in table.columns])


def delete_rows(table: DataFrame, where: Column | str) -> DataFrame:
    """Remove rows matching ``where``; rows whose condition is NULL stay.  Nothing cascades."""
    return table.where(~F.coalesce(_as_condition(where), F.lit(False)))


def key_lookup(table: DataFrame, keys: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The rows of ``table`` whose key is among ``keys``, chosen columns only (a semi join)."""
    wanted = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(wanted, key, "left_semi").select(*columns)
