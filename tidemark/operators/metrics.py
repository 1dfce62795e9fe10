"""Load checks and capture reports: counts, log positions and change activity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.lsn import lsn_text
from tidemark.functions.rows import union_all
from tidemark.functions.stamps import seconds_between
from tidemark.operators.changes import OP_INSERT, OP_UPDATE_AFTER, OP_UPDATE_BEFORE, distinct_changes
from tidemark.plans.store import settled


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(TableName, RowCount)`` per table, repeated rows included; 0 for an empty table."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("TableName"), "RowCount") for name, df in tables.items()]
    )


def max_lsn(logs: Mapping[str, DataFrame] | list[DataFrame]) -> DataFrame:
    """One row, ``MaxLSN``: the greatest position over all logs as checkpoint text; NULL if all are empty."""
    frames = list(logs.values()) if isinstance(logs, Mapping) else list(logs)
    positions = union_all([f.select("lsn") for f in frames])
    return positions.agg(lsn_text(F.max("lsn")).alias("MaxLSN"))


def max_lsn_value(logs) -> bytes | None:
    """The run's shared upper bound, fetched as bytes (one value reaches the driver)."""
    frames = list(logs.values()) if isinstance(logs, Mapping) else list(logs)
    v = union_all([f.select("lsn") for f in frames]).agg(F.max("lsn").alias("m")).first()["m"]
    return bytes(v) if v is not None else None


def capture_status(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per log: first and last position, distinct change count and oldest commit."""
    return union_all(
        [
            distinct_changes(log)
            .agg(
                lsn_text(F.min("lsn")).alias("MinLSN"),
                lsn_text(F.max("lsn")).alias("MaxLSN"),
                F.count(F.lit(1)).alias("change_rows"),
                F.min("commit_ts").alias("first_commit"),
            )
            .select(F.lit(name).alias("capture_instance"), "*")
            for name, log in logs.items()
        ]
    )


def change_counts_by_day(logs: Mapping[str, DataFrame], key_of: Mapping[str, str]) -> DataFrame:
    """Per table, commit day and code: distinct changes and distinct keys touched.

    Copies are removed by grouping on ``(day, op, lsn, seq, key)`` — copies agree on all
    of them — and a second grouping by ``(day, op)`` counts; both aggregate map-side.
    """
    out = []
    for name, log in logs.items():
        key = key_of[name]
        day = F.to_date("commit_ts").alias("commit_day")
        per_change = log.select(day, "op", "lsn", "seq", F.col(key).alias("k")).distinct()
        counts = per_change.groupBy("commit_day", "op").agg(
            F.count(F.lit(1)).alias("change_rows"), F.count_distinct("k").alias("keys")
        )
        out.append(counts.select(F.lit(name).alias("TableName"), "commit_day", "op", "change_rows", "keys"))
    return union_all(out)


def approx_changed_keys_per_day(
    logs: Mapping[str, DataFrame], key_of: Mapping[str, str], rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct keys changed per table and commit day (HyperLogLog++, ``rsd`` relative error).

    One aggregate with fixed-size sketches per day: no shuffle of keys, and copies do
    not change a distinct count.
    """
    return union_all(
        [
            log.groupBy(F.to_date("commit_ts").alias("commit_day"))
            .agg(F.approx_count_distinct(key_of[name], rsd).cast("double").alias("est_keys"))
            .select(F.lit(name).alias("TableName"), "commit_day", "est_keys")
            for name, log in logs.items()
        ]
    )


def most_changed_keys(log: DataFrame, key: str, top: int = 100) -> DataFrame:
    """The ``top`` keys with the most distinct changes (before-images excluded).

    Ranked by changes descending, then smaller key; ``rank`` runs 1 upward without gaps.
    Counting aggregates map-side; the top-k is taken per partition before the final
    merge (``TakeOrderedAndProject``), so no global sort of all keys happens.
    """
    per_key = (
        distinct_changes(log.where(F.col("op") != OP_UPDATE_BEFORE))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("changes"),
            F.min("commit_ts").alias("first_commit"),
            F.max("commit_ts").alias("last_commit"),
        )
    )
    best = per_key.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col(key).asc())).cast("int")
    )
    return ranked.select("rank", key, "changes", "first_commit", "last_commit")


def duplicate_change_rows(log: DataFrame) -> DataFrame:
    """Changes delivered more than once: ``lsn_text, seq, op, copies, identical``.

    ``identical`` is true when all copies agree in every column, NULLs equal.  A count
    per change id finds the repeats, which are written out; only their rows are then compared,
    without shuffling the log.
    """
    ids = ["lsn", "seq", "op"]
    counts = log.groupBy(*ids).agg(F.count(F.lit(1)).alias("copies"))
    repeats = settled(counts.where(F.col("copies") > 1), "repeated-changes")
    variants = (
        log.join(repeats.select(*ids), ids, "left_semi")
        .distinct()
        .groupBy(*ids)
        .agg(F.count(F.lit(1)).alias("variants"))
    )
    return repeats.join(variants, ids).select(
        lsn_text("lsn").alias("lsn_text"), "seq", "op", "copies", (F.col("variants") == 1).alias("identical")
    )


def capture_lag_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of ``commit_ts - ModifiedDate`` in seconds over distinct inserts and after-images.

    ``p50``, ``p90`` and ``p99`` come from one Greenwald-Khanna sketch
    (``percentile_approx``, rank error about ``1/accuracy``); ``max_lag`` and
    ``backdated`` (lag above one day) are exact.
    """
    rows = distinct_changes(log.where(F.col("op").isin(OP_INSERT, OP_UPDATE_AFTER))).select(
        seconds_between("ModifiedDate", "commit_ts").alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return rows.agg(
        q.alias("q"), F.max("lag").alias("max_lag"), F.count_if(F.col("lag") > 86_400).alias("backdated")
    ).select(
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_lag",
        "backdated",
    )
