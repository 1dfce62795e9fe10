"""Past states read off the change log: row versions with their validity, daily summaries, earlier table contents.

Changes are ordered by ``(lsn, seq, op)`` throughout, and copies of a change count once, so
neither arrival order nor repeated delivery matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.lsn import lsn_lit
from tidemark.operators.changes import (
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE_AFTER,
    OP_UPDATE_BEFORE,
    image_columns,
    lsn_window,
    net_tag,
)
from tidemark.spec import TAG, TableSpec

#: Changes of one stretch of the log, and the most stretches.
STRETCH_ROWS, MAX_STRETCHES = 1_000_000, 256
#: Codes that end a row's earlier state; an update's image before it does not.
EVENTS = (OP_DELETE, OP_INSERT, OP_UPDATE_AFTER)
_POSITION = ("lsn", "seq", "op")


def _log_place(lsn: Column) -> Column:
    """A position as a floating number that never falls as positions rise."""
    halves = [F.conv(F.substring(F.lpad(F.hex(lsn), 20, "0"), at, 10), 16, 10).cast("double") for at in (1, 11)]
    return halves[0] * 2.0**40 + halves[1]


def log_stretch(log: DataFrame, stretch_rows: int = STRETCH_ROWS) -> Column:
    """The number of the stretch that a change lies in: consecutive parts of the log of about equal size.

    The bounds come from one pass over the positions.  Changes of one commit share a stretch.
    """
    rows = log.count()
    parts = min(MAX_STRETCHES, rows // stretch_rows + 1)
    if parts == 1:
        return F.lit(0)
    shares = [i / parts for i in range(1, parts)]
    bounds = log.agg(F.percentile_approx(_log_place(F.col("lsn")), shares).alias("b")).first()["b"]
    place = _log_place(F.col("lsn"))
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound < place))


def row_versions(extract: DataFrame, log: DataFrame, spec: TableSpec, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """Every state a row has had, with the time it held.

    Returns the key, ``version_no`` (from 1 in log order), ``valid_from``, ``valid_to`` and
    the other columns.  An insert or update starts a version, which holds until the key's
    next change.  If a key's first change is a delete or an update, the image before it is a
    version whose start is unknown.  A row of ``extract`` whose key never changed has one
    version without bounds.  Changes without a key are left out.

    A key may hold a large part of all changes.  Its versions are therefore numbered and
    closed within stretches of the log, each in a task of its own, and one small row per key
    and stretch carries the count and the next change's time across their borders.
    """
    keys, payload = list(spec.keys), spec.payload_columns
    log = log.where(F.col("op").between(OP_DELETE, OP_UPDATE_AFTER)).dropna(subset=keys)
    image, position = F.struct(*payload), F.struct(*_POSITION)

    event_position = F.when(F.col("op").isin(*EVENTS), position)
    opening = log.groupBy(*keys).agg(
        F.min_by(F.struct("op", image.alias("image")), position).alias("first"),
        F.min_by("commit_ts", event_position).alias("until"),
    )
    known_before = F.col("first.op").isin(OP_DELETE, OP_UPDATE_BEFORE)
    no_time = F.lit(None).cast("timestamp_ntz")
    before = opening.where(known_before).select(
        *keys, F.lit(1).cast("long").alias("version_no"), no_time.alias("valid_from"), F.col("until").alias("valid_to"), "first.image.*"
    )

    events = (
        log.where(F.col("op").isin(*EVENTS))
        .withColumn("_stretch", log_stretch(log, stretch_rows))
        .repartition(*keys, "_stretch")
        .dropDuplicates([*keys, "_stretch", *_POSITION])
    )
    starts = (F.col("op") != OP_DELETE).cast("long")
    across = Window.partitionBy(*keys).orderBy("_stretch")
    borders = (
        events.groupBy(*keys, "_stretch")
        .agg(F.min_by("commit_ts", position).alias("begins"), F.sum(starts).alias("starts"))
        .join(opening.select(*keys, known_before.cast("long").alias("known_before")), keys)
        .select(
            *keys,
            "_stretch",
            F.lead("begins").over(across).alias("next_begins"),
            (F.col("known_before") + F.sum("starts").over(across) - F.col("starts")).alias("earlier"),
        )
    )
    within = Window.partitionBy(*keys, "_stretch").orderBy(*_POSITION)
    during = (
        events.withColumn("_next", F.lead("commit_ts").over(within))
        .withColumn("_number", F.sum(starts).over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("op") != OP_DELETE)
        .join(borders, [*keys, "_stretch"])
        .select(
            *keys,
            (F.col("earlier") + F.col("_number")).alias("version_no"),
            F.col("commit_ts").alias("valid_from"),
            F.coalesce("_next", "next_begins").alias("valid_to"),
            *payload,
        )
    )
    unchanged = extract.join(opening.select(*keys), keys, "left_anti").select(
        *keys, F.lit(1).cast("long").alias("version_no"), no_time.alias("valid_from"), no_time.alias("valid_to"), *payload
    )
    return before.unionByName(during).unionByName(unchanged)


def state_at(extract: DataFrame, log: DataFrame, spec: TableSpec, position: bytes | str) -> DataFrame:
    """The table as it stood at a log position: ``extract`` with every later change taken back.

    A key's first later change tells: before an insert the key was absent, otherwise the
    image before the change holds.  Keys without later changes keep their row.
    """
    image = F.struct("op", *spec.payload_columns)
    first = lsn_window(log, position, None).groupBy(*spec.keys).agg(F.min_by(image, F.struct(*_POSITION)).alias("first"))
    untouched = extract.select(*spec.columns).join(first, list(spec.keys), "left_anti")
    before = first.where(F.col("first.op").isin(OP_DELETE, OP_UPDATE_BEFORE)).select(*spec.keys, "first.*")
    return untouched.select(*spec.columns).unionByName(before.select(*spec.columns))


def change_summary(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and calendar day of commits, from which the net change of any span of days follows.

    Returns the keys, ``change_day``, ``changes``, ``first_op``, ``last_op`` and the last
    change's image.  Images before an update do not count.
    """
    keys = list(keys)
    payload = [c for c in image_columns(log) if c not in keys]
    position = F.struct(*_POSITION)
    rows = log.where(F.col("op").isin(*EVENTS)).withColumn("change_day", F.to_date("commit_ts"))
    # Copies collapse first; each task combines its rows before both shuffles.
    each = rows.groupBy(*keys, "change_day", *_POSITION).agg(F.first(F.struct(*payload)).alias("image"))
    days = each.groupBy(*keys, "change_day").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min_by("op", position).alias("first_op"),
        F.max_by(F.struct("op", "image"), position).alias("last"),
    )
    return days.select(*keys, "change_day", "changes", "first_op", F.col("last.op").alias("last_op"), "last.image.*")


def merged_summary(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine summaries of days, or of spans of days, into one row per key, in any grouping.

    ``change_day`` becomes the span's last day.  This holds while commit times never fall
    as log positions rise.
    """
    keys = list(keys)
    last = [c for c in days.columns if c not in (*keys, "changes", "first_op")]
    return days.groupBy(*keys).agg(
        F.sum("changes").alias("changes"),
        F.min_by("first_op", "change_day").alias("first_op"),
        F.max_by(F.struct(*last), "change_day").alias("_last"),
    ).select(*keys, "_last.change_day", "changes", "first_op", *[f"_last.{c}" for c in last if c != "change_day"])


def summary_net_changes(summary: DataFrame, keep_cancelled: bool = False) -> DataFrame:
    """The net change of each key of a merged summary, as :func:`tidemark.operators.changes.net_changes` gives it."""
    columns = [c for c in summary.columns if c not in ("change_day", "changes", "first_op", "last_op")]
    tag = net_tag(F.col("first_op"), F.col("last_op"), keep_cancelled)
    return summary.select(tag.alias(TAG), *columns).where(F.col(TAG).isNotNull())


def replica_faults(replica: DataFrame, log: DataFrame, spec: TableSpec, position: bytes | str) -> DataFrame:
    """Rows of a replica that differ from what the log says stood at ``position``.

    Only keys that the log names are judged, one row per key that departs: the key,
    ``fault`` (``unexpected``, ``missing`` or ``stale``) and ``pending``, true if the key
    has changes after the position.  The source is not read.
    """
    keys, payload = list(spec.keys), spec.payload_columns
    place, state = F.struct(*_POSITION), F.struct("op", F.struct(*payload).alias("image"))
    later = F.col("lsn") > lsn_lit(position)
    told = log.groupBy(*keys).agg(
        F.max_by(state, F.when(~later & F.col("op").isin(*EVENTS), place)).alias("last"),
        F.min_by(state, F.when(later, place)).alias("next"),
        F.max(later).alias("pending"),
    )
    held = F.when(F.col("last").isNotNull(), F.col("last.op") != OP_DELETE).otherwise(F.col("next.op") != OP_INSERT)
    expected = told.where("last is not null or next is not null").select(
        *keys, "pending", held.alias("_held"), F.coalesce("last", "next")["image"].alias("_image")
    )
    there = replica.select(*keys, F.struct(*payload).alias("_row"))
    fault = (
        F.when(~F.col("_held") & F.col("_row").isNotNull(), "unexpected")
        .when(F.col("_held") & F.col("_row").isNull(), "missing")
        .when(F.col("_held") & ~F.col("_row").eqNullSafe(F.col("_image")), "stale")
    )
    judged = expected.join(there, keys, "left").select(*keys, fault.alias("fault"), "pending")
    return judged.where(F.col("fault").isNotNull())


def versions_at(rows: DataFrame, versions: DataFrame, row_keys: Sequence[str], keys: Sequence[str], at: str) -> DataFrame:
    """Add to each row the version of ``keys`` that held at its time ``at``; NULLs if none did.

    ``versions`` has ``keys``, ``version_no``, ``valid_from``, ``valid_to`` (excluded) and
    the columns to add.  A missing end is open, a missing start holds never.  Where several
    versions hold, the latest counts.  ``row_keys`` tell the rows apart.
    """
    kept = [c for c in rows.columns if c not in row_keys]
    added = [c for c in versions.columns if c not in (*keys, "version_no", "valid_from", "valid_to")]
    there = versions.select(*[F.col(k).alias(f"_{k}") for k in keys], "version_no", "valid_from", "valid_to", F.struct(*added).alias("_held"))
    holds = (F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    for k in keys:
        holds = holds & (F.col(k) == F.col(f"_{k}"))
    latest = F.max_by("_held", "version_no").alias("_held")
    found = rows.join(there, holds, "left").groupBy(*row_keys).agg(F.first(F.struct(*kept)).alias("_row"), latest)
    return found.select(*row_keys, "_row.*", "_held.*")
