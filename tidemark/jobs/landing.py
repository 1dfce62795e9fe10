"""Bulk loading of dropped CSV files held as raw lines."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import union_all
from tidemark.functions.stamps import stamp_lit
from tidemark.jobs.context import JobContext
from tidemark.operators.checks import split_conflicts
from tidemark.plans.admission import Admission, admit, loaded_lines
from tidemark.sources.landing import file_summary, judged_lines, parse_kind, reject_report, rejects
from tidemark.spec import ALL_TABLES, ORDER_ITEMS


def csv_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every dropped file by kind; write typed rows and quarantine rejects; one summary row per file.

    Each kind becomes a table with that table's columns.  All rejected lines, those of files
    of an unknown kind included, go to one quarantine table with file, line number, text and
    reason, from which they can be repaired and dropped again.
    """
    ctx = JobContext.writing(spark, folder, "csv_bulk_load")
    root = f"{ctx.warehouse.root}/landing"
    judged = ctx.warehouse.write(judged_lines(ctx.tables.landing_lines()), f"{root}/_lines")
    tables = {spec.name: parse_kind(judged, spec).loaded for spec in ALL_TABLES}
    tables["_quarantine"] = rejects(judged)
    # The tables are independent: write them as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(lambda item: ctx.warehouse.write(item[1], f"{root}/{item[0]}"), tables.items()))
    return file_summary(judged)


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rejected CSV line with the first rule it breaks."""
    return reject_report(JobContext.reading(spark, folder).tables.landing_lines(), ALL_TABLES)


def _admitted(ctx: JobContext, sources: dict[str, DataFrame]) -> tuple[DataFrame, Admission, dict[str, DataFrame]]:
    """Judge a drop's lines and write the source tables with the admitted rows added.

    Returns the judged lines, the admission and the new source tables.  Refused and rejected
    lines go to quarantine tables with their text and reason.
    """
    root = ctx.warehouse.root
    judged = ctx.warehouse.write(judged_lines(ctx.tables.landing_lines()), f"{root}/landing/_lines")
    result = admit(loaded_lines(judged), sources, ALL_TABLES)
    tables = {s.name: sources[s.name].select(*s.columns).unionByName(result.admitted[s.name].select(*s.columns)) for s in ALL_TABLES}
    tables |= {"_refused": result.refused, "_rejected": rejects(judged)}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        written = dict(zip(tables, pool.map(lambda item: ctx.warehouse.write(item[1], f"{root}/source/{item[0]}"), tables.items())))
    return judged, result, written


def admit_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Add landed rows to the source tables where their rules allow it; returns the lines refused.

    Every source table is written anew with its admitted rows.  Refused lines go to a
    quarantine table with their text and reason.
    """
    ctx = JobContext.writing(spark, folder, "admit_landed_rows")
    _, _, written = _admitted(ctx, {s.name: ctx.tables.extract(s) for s in ALL_TABLES})
    return written["_refused"].select("file_name", "line_no", "reason")


def deliver_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bring dropped files through parsing, the tables' rules and a watermark run; tells where every line ended.

    ``outcome`` is ``rejected`` (does not parse), ``refused`` (breaks a rule), ``late`` (its
    stamp is not above the stored watermark, so the run passes it by) or ``delivered``.
    """
    lines = {ORDER_ITEMS.name: f"{folder}/order_lines_replica.parquet"}
    ctx = JobContext.writing(spark, folder, "deliver_landed_files", targets=lines)
    judged, result, sources = _admitted(ctx, {s.name: ctx.tables.extract(s) for s in ALL_TABLES})
    marks = {s.name: ctx.warehouse.control.row(s.name)["LastWatermark"] for s in ALL_TABLES}
    # Admitted lines have keys of their own, so they take no part in conflicts.
    sources[ORDER_ITEMS.name], aside = split_conflicts(sources[ORDER_ITEMS.name], ORDER_ITEMS.keys)
    ctx.warehouse.write(aside, f"{ctx.warehouse.root}/_quarantine/{ORDER_ITEMS.name}")
    for spec in ALL_TABLES:
        ctx.loader.incremental_load(spec, sources[spec.name])
    no_reason = F.lit(None).cast("string").alias("reason")
    found = [
        rejects(judged).select("file_name", "line_no", F.lit("rejected").alias("outcome"), "reason"),
        result.refused.select("file_name", "line_no", F.lit("refused").alias("outcome"), "reason"),
    ]
    for spec in ALL_TABLES:
        late = F.lit(False) if marks[spec.name] is None else F.col(spec.modified_col) <= stamp_lit(marks[spec.name])
        outcome = F.when(late, "late").otherwise("delivered").alias("outcome")
        found.append(result.admitted[spec.name].select("file_name", "line_no", outcome, no_reason))
    return union_all(found)
