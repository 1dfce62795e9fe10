"""Checkpoint-table jobs and the day-by-day catch-up, checked against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from tidemark.functions.lsn import format_lsn
from tidemark.jobs import control, loads
from tidemark.plans import control as ctl
from tidemark.plans.store import UnknownTable
from tidemark.sources.tables import TableSet
from tidemark.spec import ALL_TABLES

NOW = dt.datetime(2024, 7, 1, 8, 30)


def log_end(folder):
    con = duckdb.connect()
    return con.execute(
        f"SELECT max(lsn) FROM (SELECT lsn FROM '{folder}/order_changes_log.parquet' "
        f"UNION ALL SELECT lsn FROM '{folder}/customer_changes_log.parquet')"
    ).fetchone()[0]


def test_baseline_and_advance_keep_the_other_checkpoint(spark, sf001):
    tables = TableSet(spark, sf001)
    before = {r["TableName"]: r for r in tables.control().collect()}
    end = format_lsn(log_end(sf001))
    base = {r["TableName"]: r for r in ctl.seed_cdc_baseline(tables.control(), end, ["Customers", "Orders"], NOW).collect()}
    for name in ("Customers", "Orders"):
        assert base[name]["LastProcessedLSN"] == end and base[name]["LastRunStatus"] == "CDC_BASELINE"
        assert base[name]["LastRunTime"] == NOW and base[name]["LastWatermark"] == before[name]["LastWatermark"]
    assert base["Products"] == before["Products"]

    mark = dt.datetime(2024, 6, 30, 23, 59, 59, 123456)
    moved = {r["TableName"]: r for r in ctl.advance_checkpoint(tables.control(), "OrderItems", NOW, watermark=mark).collect()}
    assert moved["OrderItems"]["LastWatermark"] == mark
    assert moved["OrderItems"]["LastProcessedLSN"] == before["OrderItems"]["LastProcessedLSN"]
    assert moved["OrderItems"]["LastRunStatus"] == "SUCCESS"
    with pytest.raises(UnknownTable):
        ctl.advance_checkpoint(tables.control(), "Nope", NOW)


def test_baseline_jobs_set_every_table(spark, sf001):
    end = format_lsn(log_end(sf001))
    rows = {r["TableName"]: r for r in control.seed_cdc_baseline(spark, sf001).collect()}
    assert {r["LastProcessedLSN"] for r in rows.values()} == {end}
    assert len({r["LastRunTime"] for r in rows.values()}) == 1
    setup = {r["TableName"]: r for r in control.initial_setup(spark, sf001).collect()}
    assert {r["LastRunStatus"] for r in setup.values()} == {"CDC_BASELINE"}
    con = duckdb.connect()
    newest = con.execute(f"SELECT max(ModifiedDate) FROM '{sf001}/order_lines_src.parquet'").fetchone()[0]
    assert setup["OrderItems"]["LastWatermark"] == newest
    advanced = {r["TableName"]: r for r in control.advance_checkpoint(spark, sf001).collect()}
    assert advanced["Orders"]["LastProcessedLSN"] == end and advanced["Orders"]["LastRunStatus"] == "SUCCESS"
    assert [s.name for s in ALL_TABLES] == ["Customers", "Products", "Orders", "OrderItems"]


def python_catch_up(folder):
    """Replay the pending order changes one commit day at a time with the strict merge rules."""
    con = duckdb.connect()
    lo = con.execute(f"SELECT from_hex(substr(LastProcessedLSN, 3)) FROM '{folder}/etl_control.parquet' WHERE TableName = 'Orders'").fetchone()[0]
    hi = log_end(folder)
    state = {r[0]: r for r in con.execute(f"SELECT * FROM '{folder}/orders_replica.parquet'").fetchall()}
    changes = con.execute(
        f"SELECT DISTINCT lsn, seq, op, CAST(commit_ts AS DATE) AS day, OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate "
        f"FROM '{folder}/order_changes_log.parquet' WHERE op IN (1, 2, 4) AND lsn > ? AND lsn <= ? ORDER BY lsn, seq, op",
        [lo, hi],
    ).fetchall()
    by_day = defaultdict(list)
    for c in changes:
        by_day[c[3]].append(c)
    for day in sorted(by_day):
        first, last = {}, {}
        for c in by_day[day]:
            first.setdefault(c[4], c[2])
            last[c[4]] = c
        for key, c in last.items():
            f, op = first[key], c[2]
            image = tuple(c[4:])
            if f == 2 and op in (2, 4) and key not in state:
                state[key] = image
            elif f in (1, 4) and op in (2, 4) and key in state:
                state[key] = image
            elif f in (1, 4) and op == 1 and key in state:
                del state[key]
    return state


def test_catch_up_day_by_day(spark, sf0001):
    expected = python_catch_up(sf0001)
    got = {r["OrderID"]: tuple(r) for r in loads.cdc_catch_up(spark, sf0001).collect()}
    assert got == expected


def test_catch_up_resumes_after_the_last_finished_day(spark, sf0001):
    from pyspark.sql import functions as F

    from tidemark.jobs.context import JobContext
    from tidemark.spec import ORDERS

    ctx = JobContext.writing(spark, sf0001, "test_catch_up_resume")
    ctx.loader.metrics = False
    log = ctx.tables.change_log(ORDERS)
    lo = ctx.warehouse.control.row("Orders")["LastProcessedLSN"]
    day_ends = (
        log.where(F.col("lsn") > F.unhex(F.lit(lo[2:])))
        .groupBy(F.to_date("commit_ts").alias("d"))
        .agg(F.max("lsn").alias("e"))
        .orderBy("d")
        .collect()
    )
    stop = bytes(day_ends[2]["e"])  # a run that stopped after its third day
    first = ctx.loader.cdc_catch_up(ORDERS, log, stop)
    assert len(first) == 3
    assert ctx.warehouse.control.row("Orders")["LastProcessedLSN"] == format_lsn(stop)
    rest = ctx.loader.cdc_catch_up(ORDERS, log, ctx.log_end())
    assert len(first) + len(rest) == len(day_ends)
    got = {r["OrderID"]: tuple(r) for r in ctx.target(ORDERS).collect()}
    assert got == python_catch_up(sf0001)


def test_compaction_report_counts_what_reads_replay(spark, sf0001):
    from tidemark.jobs import loads

    got = {r["TableName"]: (r["pending_batches"], r["pending_rows"]) for r in loads.compaction_report(spark, sf0001).collect()}
    assert set(got) == {"Customers", "Products", "Orders", "OrderItems"}
    assert got["Orders"][0] == 2 and got["Orders"][1] > 0 and got["Products"] == got["OrderItems"] == (0, 0)
