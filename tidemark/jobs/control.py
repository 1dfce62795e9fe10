"""Checkpoint-table jobs: seeding, baselines, advancing, pending work and load bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lsn import format_lsn, parse_lsn
from tidemark.functions.rows import union_all
from tidemark.functions.stamps import seconds_between, stamp_lit
from tidemark.jobs.context import JobContext
from tidemark.operators.changes import OP_UPDATE_BEFORE, distinct_changes, lsn_window
from tidemark.operators.watermark import high_watermark as high_watermark_of
from tidemark.operators.watermark import watermark_report as watermark_report_of
from tidemark.plans import control as ctl
from tidemark.plans.store import ControlTable
from tidemark.sources.tables import EXTRACTS
from tidemark.spec import ALL_TABLES, BY_NAME, CUSTOMERS, ORDERS


def seed_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """A new checkpoint table from the table definitions, each watermark at its extract's newest stamp."""
    ctx = JobContext.writing(spark, folder, "seed_watermarks")
    control = ControlTable(spark, f"{ctx.warehouse.root}/_seeded_control")
    extracts = {s.name: ctx.tables.extract(s) for s in ALL_TABLES}
    control.commit(ctl.seed_watermarks(extracts, ALL_TABLES))
    return control.current()


def seed_cdc_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Every table's log position set to the current end of the logs, status ``CDC_BASELINE``."""
    ctx = JobContext.writing(spark, folder, "seed_cdc_baseline")
    control = ctx.warehouse.control
    end = format_lsn(ctx.log_end())
    control.commit(ctl.seed_cdc_baseline(control.stored(), end, [s.name for s in ALL_TABLES], ctx.loader.now))
    return control.current()


def advance_checkpoint(spark: SparkSession, folder: str, table: str = "Orders") -> DataFrame:
    """Record a finished Orders load at the end of the logs: position set, watermark kept, ``SUCCESS``."""
    ctx = JobContext.writing(spark, folder, "advance_checkpoint")
    ctx.warehouse.control.update(table, ctx.loader.now, lsn=format_lsn(ctx.log_end()))
    return ctx.warehouse.control.current()


def initial_setup(spark: SparkSession, folder: str) -> DataFrame:
    """After a full load: watermarks from each extract's newest stamp, then every position at the log end.

    Two commits, in that order, so the status ends as ``CDC_BASELINE``.
    """
    ctx = JobContext.writing(spark, folder, "initial_setup")
    control = ctx.warehouse.control
    names = [r["TableName"] for r in control.stored().select("TableName").collect()]
    unknown = [n for n in names if n not in EXTRACTS]
    if unknown:
        raise KeyError(f"no source extract for tables {unknown}")
    marks = union_all(
        [
            ctx.tables.extract(BY_NAME[n]).agg(F.max(BY_NAME[n].modified_col).alias("_wm")).select(
                F.lit(n).alias("TableName"), "_wm"
            )
            for n in names
        ]
    )
    stored = control.stored()
    seeded = stored.join(F.broadcast(marks), "TableName", "left").select(
        "TableName",
        F.col("_wm").alias("LastWatermark"),
        *[c for c in stored.columns if c not in ("TableName", "LastWatermark")],
    )
    control.commit(seeded)
    control.commit(ctl.seed_cdc_baseline(control.stored(), format_lsn(ctx.log_end()), names, ctx.loader.now))
    return control.current()


def pending_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per checkpoint row: has the log moved past its position, and how many distinct changes wait."""
    ctx = JobContext.reading(spark, folder)
    return ctl.pending_changes(ctx.tables.control(), ctx.tables.change_logs(), format_lsn(ctx.log_end()))


def high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Upper bound of each table's next watermark window (1900-01-01 for an empty extract)."""
    t = JobContext.reading(spark, folder).tables
    return union_all(
        [
            high_watermark_of(t.extract(s), s.modified_col).select(F.lit(s.name).alias("TableName"), "NewWatermark")
            for s in ALL_TABLES
        ]
    )


def watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each extract's newest stamp as ``yyyy-MM-dd HH:mm:ss.SSS`` text; NULL for an empty extract."""
    t = JobContext.reading(spark, folder).tables
    return union_all(
        [
            watermark_report_of(t.extract(s), s.modified_col).select(F.lit(s.name).alias("TableName"), "LastWatermark")
            for s in ALL_TABLES
        ]
    )


def replica_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """How far each replica trails its source and checkpoints: newest stamps, lag and waiting changes.

    Each figure is a one-row aggregate keyed by the table name; the stored position is
    read first and filters the log scan as a literal.
    """
    t = JobContext.reading(spark, folder).tables
    stored = {r["TableName"]: r for r in t.control().collect()}
    parts = []
    for spec in (CUSTOMERS, ORDERS):
        name = F.lit(spec.name).alias("TableName")
        row = stored.get(spec.name)
        src = t.extract(spec).agg(F.max(spec.modified_col).alias("src_max")).select(name, "src_max")
        rep = t.replica(spec).agg(F.max(spec.modified_col).alias("rep_max")).select(name, "rep_max")
        position = parse_lsn(row["LastProcessedLSN"]) if row is not None else None
        log = t.change_log(spec).where(F.col("op") != OP_UPDATE_BEFORE)
        waiting = (
            distinct_changes(lsn_window(log, position, None).select("lsn", "seq", "op"))
            .agg(F.count(F.lit(1)).alias("pending"))
            .select(name, F.when(F.lit(position is not None), F.col("pending")).otherwise(0).alias("pending"))
        )
        mark = stamp_lit(row["LastWatermark"] if row is not None else None)
        joined = src.join(rep, "TableName").join(waiting, "TableName")
        parts.append(
            joined.select(
                "TableName",
                "src_max",
                "rep_max",
                seconds_between("rep_max", "src_max").alias("lag_seconds"),
                mark.alias("watermark"),
                F.col("pending").cast("bigint").alias("pending"),
            )
        )
    return union_all(parts)


__all__ = [
    "advance_checkpoint",
    "high_watermark",
    "initial_setup",
    "pending_changes",
    "replica_freshness",
    "seed_cdc_baseline",
    "seed_watermarks",
    "watermark_report",
]
