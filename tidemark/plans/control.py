"""Checkpoint-table operators: seeding, baselines, advancing and pending work.

The checkpoint table holds one row per replicated table with two independent
checkpoints: ``LastWatermark`` for watermark loads and ``LastProcessedLSN`` for
change-capture loads.  These functions compute new checkpoint rows as DataFrames;
:class:`tidemark.plans.store.ControlTable` commits them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.lsn import lsn_from_text, parse_lsn
from tidemark.operators.changes import distinct_changes, lsn_window
from tidemark.functions.rows import union_all
from tidemark.plans.store import UnknownTable, advance_rows
from tidemark.spec import TableSpec

BASELINE_STATUS = "CDC_BASELINE"


def seed_watermarks(extracts: Mapping[str, DataFrame], specs: Sequence[TableSpec], from_source: bool = True) -> DataFrame:
    """One checkpoint row per table with its column list.

    With ``from_source`` the watermark starts at the extract's newest stamp (NULL for
    an empty extract); otherwise it starts NULL, so the first load takes every row.
    Log position, status and run time start NULL.
    """
    rows = []
    for spec in specs:
        if from_source:
            wm = extracts[spec.name].agg(F.max(spec.modified_col).alias("LastWatermark"))
        else:
            wm = extracts[spec.name].sparkSession.range(1).select(F.lit(None).cast("timestamp_ntz").alias("LastWatermark"))
        rows.append(
            wm.select(
                F.lit(spec.name).alias("TableName"),
                "LastWatermark",
                F.lit(None).cast("string").alias("LastProcessedLSN"),
                F.lit(None).cast("string").alias("LastRunStatus"),
                F.lit(None).cast("timestamp_ntz").alias("LastRunTime"),
                F.array(*[F.lit(c) for c in spec.columns]).alias("ColumnList"),
            )
        )
    return union_all(rows)


def seed_cdc_baseline(control: DataFrame, max_lsn: str | None, tables: Sequence[str], now: dt.datetime) -> DataFrame:
    """Set the listed tables' log position to ``max_lsn`` with status ``CDC_BASELINE``.

    Changes up to that position are then never applied.  Take the baseline before a
    full copy, not after it, or changes made during the copy are lost.
    """
    return advance_rows(control, tables, now, lsn=max_lsn, status=BASELINE_STATUS)


def advance_checkpoint(
    control: DataFrame,
    table: str,
    now: dt.datetime,
    watermark: dt.datetime | None = None,
    lsn: str | None = None,
) -> DataFrame:
    """Record a finished load: set each supplied checkpoint, keep the other, mark ``SUCCESS``.

    An unknown table is an error rather than a silent no-op.
    """
    names = {r["TableName"] for r in control.select("TableName").collect()}
    if table not in names:
        raise UnknownTable(f"no checkpoint row for table {table!r}")
    return advance_rows(control, [table], now, watermark=watermark, lsn=lsn, status="SUCCESS")


def pending_changes(control: DataFrame, logs: Mapping[str, DataFrame], max_lsn: str | None) -> DataFrame:
    """Per checkpoint row: whether the log moved past its position, and how many changes wait.

    ``has_changes`` is NULL for a NULL position.  ``pending_rows`` counts distinct changes
    (every code) beyond the position in the table's own log; 0 for tables without a log
    or without a position.  The checkpoint rows (one per replicated table) are read
    first, so each log is filtered by a literal position at the scan and only the
    changes past it are de-duplicated and counted.
    """
    spark = control.sparkSession
    positions = {r["TableName"]: r["LastProcessedLSN"] for r in control.select("TableName", "LastProcessedLSN").collect()}
    counts = [
        distinct_changes(lsn_window(log, parse_lsn(positions[name]), None).select("lsn", "seq", "op"))
        .agg(F.count(F.lit(1)).alias("pending_rows"))
        .select(F.lit(name).alias("TableName"), "pending_rows")
        for name, log in logs.items()
        if positions.get(name) is not None
    ]
    waiting = union_all(counts) if counts else spark.createDataFrame([], "TableName string, pending_rows bigint")
    stored = F.col("LastProcessedLSN")
    return control.join(waiting, "TableName", "left").select(
        "TableName",
        stored.alias("LastProcessedLSN"),
        F.lit(max_lsn).cast("string").alias("MaxLSN"),
        F.when(stored.isNotNull(), lsn_from_text(stored) != lsn_from_text(F.lit(max_lsn))).alias("has_changes"),
        F.coalesce(F.col("pending_rows"), F.lit(0)).cast("bigint").alias("pending_rows"),
    )


def pending_batches(stored: DataFrame) -> DataFrame:
    """Per replicated table, the staged batches and rows that each read must still replay over its base.

    ``stored`` is the checkpoint table with its target folders (``ControlTable.stored``).  Many
    batches, or many rows against the size of the target, are a reason to compact it.
    """
    rows = F.aggregate("Deltas", F.lit(0).cast("long"), lambda total, d: total + d["rows"])
    return stored.select(
        "TableName",
        F.coalesce(F.size("Deltas"), F.lit(0)).alias("pending_batches"),
        F.coalesce(rows, F.lit(0)).cast("bigint").alias("pending_rows"),
    )
