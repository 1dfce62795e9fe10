"""Keyed merges expressed as joins.

Parquet has no row-level writes, so a merge produces the whole new table as a
DataFrame that the caller writes to a new location.

Merge outcomes by staged tag (``merge_upsert`` never reads the tag):

=============  =====  ============  ================  =================
key in target  tag    upsert        cdc, strict       cdc, converge
=============  =====  ============  ================  =================
yes            I      update        ignored           update
yes            U      update        update            update
yes            D      update        delete            delete
yes            NULL   update        ignored           ignored
no             I      insert        insert            insert
no             U      insert        ignored           insert
no             D      insert        ignored           ignored
no             NULL   insert        ignored           ignored
=============  =====  ============  ================  =================

Target rows without a staged row are always kept.

Plan shape: the staged batch is usually far smaller than the target.  Only its key
and tag columns meet the target, through anti and semi joins; when the caller knows
the batch's row count and it is within ``broadcast_max_rows`` those columns are
broadcast, so the target is scanned but never shuffled.  Beyond that bound (a first
load can stage the whole table) Spark plans sort-merge joins and adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.spec import TAG

#: Largest staged batch whose keys and tags are broadcast (about 16 bytes a row).
DEFAULT_BROADCAST_ROWS = 2_000_000

STRICT = "strict"
CONVERGE = "converge"
#: Upsert: every staged row is applied whatever its tag (watermark loads).
UPSERT = "upsert"


class KeyViolation(ValueError):
    """A batch or table holds NULL or repeated key values; ``staged_rows`` is the batch's size, if known."""

    staged_rows = 0


class KeyCollision(ValueError):
    """Rows to insert carry keys that already exist."""


def bounded_broadcast(df: DataFrame, rows: int | None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its counted size is within ``max_rows``."""
    if rows is not None and rows <= max_rows:
        return F.broadcast(df)
    return df


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where((F.col("row_count") > 1) | null_key)


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Raise :class:`KeyViolation` when a key is NULL or repeated.

    A grouped count on the key columns only; at most five offenders reach the driver
    for the message.
    """
    bad = key_violations(df, keys).limit(5).collect()
    if bad:
        shown = ", ".join(f"{tuple(r[k] for k in keys)} x{r['row_count']}" for r in bad)
        raise KeyViolation(f"{what} has NULL or repeated keys {list(keys)}: {shown}")


def upsert_guard(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    staged_rows: int | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> dict[str, int]:
    """Key check and outcome counts of an upsert batch in one aggregate.

    ``bad`` counts NULL or repeated staged keys (the batch must be refused when it is
    not 0); ``inserted`` and ``updated`` count staged keys absent from and present in
    the target.  Only key columns are read, and the target's keys meet the batch's
    keys through a semi join.
    """
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    per_key = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    present = _present_keys(target, bounded_broadcast(staged.select(*keys), staged_rows, broadcast_max_rows), keys)
    flagged = per_key.join(present.withColumn("_present", F.lit(True)), keys, "left")
    here = F.coalesce(F.col("_present"), F.lit(False))
    row = flagged.agg(
        F.count_if((F.col("n") > 1) | null_key).alias("bad"),
        F.count_if(~here).alias("inserted"),
        F.count_if(here).alias("updated"),
    ).first()
    return {"bad": int(row["bad"]), "inserted": int(row["inserted"]), "updated": int(row["updated"])}


def merge_upsert(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    staged_rows: int | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every staged row wins (NULLs included, no recency test); unmatched targets stay.

    The staged batch must already be free of NULL and repeated keys
    (:func:`require_unique_keys`).
    """
    keys = list(keys)
    cols = target.columns
    staged_keys = bounded_broadcast(staged.select(*keys), staged_rows, broadcast_max_rows)
    kept = target.join(staged_keys, keys, "left_anti")
    return kept.unionByName(staged.select(*cols))


def _present_keys(target: DataFrame, staged_keys: DataFrame, keys: list[str]) -> DataFrame:
    """Staged keys that the target holds: no larger than the batch."""
    return target.select(*keys).join(staged_keys.select(*keys), keys, "left_semi")


def merge_cdc(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    mode: str = STRICT,
    staged_rows: int | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Apply a tagged batch (at most one row per key) to ``target``; see the module table.

    ``strict`` applies ``I`` only to absent keys and ``U``/``D`` only to present ones.
    ``converge`` makes every tagged key end as its tag says, which repairs drift and
    makes replays of a window harmless (pair it with netting that keeps cancelled keys).
    """
    if mode not in (STRICT, CONVERGE):
        raise ValueError(f"mode must be {STRICT!r} or {CONVERGE!r}, not {mode!r}")
    keys = list(keys)
    cols = target.columns
    tags = bounded_broadcast(staged.select(*keys, TAG), staged_rows, broadcast_max_rows)
    tag = F.col(TAG)
    if mode == CONVERGE:
        kept = target.join(tags.where(tag.isin("I", "U", "D")).select(*keys), keys, "left_anti")
        return kept.unionByName(staged.where(tag.isin("I", "U")).select(*cols))
    kept = target.join(tags.where(tag.isin("U", "D")).select(*keys), keys, "left_anti")
    present = _present_keys(target, tags.where(tag.isin("I", "U")), keys)
    updates = staged.where(tag == "U").join(present, keys, "left_semi")
    inserts = staged.where(tag == "I").join(present, keys, "left_anti")
    return kept.unionByName(updates.select(*cols)).unionByName(inserts.select(*cols))


def merge_outcomes(
    target: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    mode: str = STRICT,
    staged_rows: int | None = None,
    broadcast_max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> dict[str, int]:
    """How many staged rows a merge inserts, updates, deletes and ignores.

    Only the batch's keys meet the target (a semi join), and one small grouped count
    per tag and presence reaches the driver.
    """
    keys = list(keys)
    tags = bounded_broadcast(staged.select(*keys, TAG), staged_rows, broadcast_max_rows)
    present = _present_keys(target, tags, keys).withColumn("_present", F.lit(True))
    counts = (
        staged.select(*keys, TAG)
        .join(present, keys, "left")
        .groupBy(TAG, F.coalesce(F.col("_present"), F.lit(False)).alias("present"))
        .count()
        .collect()
    )
    out = {"inserted": 0, "updated": 0, "deleted": 0, "ignored": 0}
    for r in counts:
        t, here, n = r[TAG], r["present"], r["count"]
        if mode == UPSERT:
            kind = "updated" if here else "inserted"
        elif t == "D" and here:
            kind = "deleted"
        elif t == "U" and here:
            kind = "updated"
        elif t == "I" and not here:
            kind = "inserted"
        elif mode == CONVERGE and t in ("I", "U"):
            kind = "updated" if here else "inserted"
        else:
            kind = "ignored"
        out[kind] += n
    return out
