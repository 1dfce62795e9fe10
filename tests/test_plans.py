"""Plan shapes: filters reach the scan, no Python evaluation, small batches never shuffle the target."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from tidemark.functions.lsn import parse_lsn
from tidemark.jobs import checks, control, edits, loads, reconcile
from tidemark.jobs.context import JobContext
from tidemark.operators.changes import net_changes
from tidemark.operators.merge import merge_cdc
from tidemark.operators.watermark import watermark_window
from tidemark.plans.bucketed import BucketedTable
from tidemark.sources.tables import TableSet
from tidemark.spec import ORDER_ITEMS, ORDERS


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_log_window_is_pushed_to_the_scan(spark, sf001):
    t = TableSet(spark, sf001)
    lo = parse_lsn(t.control().where("TableName = 'Orders'").first()["LastProcessedLSN"])
    plan = plan_text(net_changes(t.change_log(ORDERS), ORDERS.keys, lo, None))
    assert "PushedFilters: [IsNotNull(lsn), GreaterThan(lsn" in plan


def test_stamp_window_is_pushed_to_the_scan(spark, sf001):
    t = TableSet(spark, sf001)
    df = watermark_window(t.extract(ORDER_ITEMS), "ModifiedDate", dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))
    plan = plan_text(df)
    assert "GreaterThan(ModifiedDate" in plan and "LessThanOrEqual(ModifiedDate" in plan


def test_small_batch_merge_does_not_shuffle_the_target(spark, sf001):
    t = TableSet(spark, sf001)
    net = net_changes(t.change_log(ORDERS), ORDERS.keys)
    staged = spark.createDataFrame(net.limit(10).collect(), net.schema)
    merged = merge_cdc(t.replica(ORDERS), staged, ORDERS.keys, staged_rows=10)
    merged.collect()
    plan = plan_text(merged)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        checks.check_columns,
        checks.check_foreign_keys,
        control.pending_changes,
        edits.key_lookup,
        reconcile.reconcile_summary,
        reconcile.sampled_reconcile,
        loads.replica_orders_by_status,
    ],
)
def test_no_python_evaluation_in_plans(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_column_pruning_reads_only_what_is_needed(spark, sf001):
    df = reconcile.missed_deletes(spark, sf001)
    plan = plan_text(df)
    assert "ReadSchema: struct<CustomerID:bigint>" in plan or "ReadSchema: struct<CustomerID:bigint,op:int>" in plan


def exchanges(node):
    """The text of every part of a physical plan that is shuffled."""
    if node.nodeName() == "Exchange":
        yield node.toString()
    for i in range(node.children().size()):
        yield from exchanges(node.children().apply(i))


@pytest.mark.parametrize("mode", ["strict", "converge", "upsert"])
def test_a_merge_never_shuffles_a_bucketed_target(spark, sf0001, mode):
    ctx = JobContext.writing(spark, sf0001, "test_bucketed")
    table = BucketedTable.write(ctx.tables.replica(ORDERS), ORDERS, f"{ctx.warehouse.root}/bucketed", 4)
    staged = ctx.warehouse.stage(net_changes(ctx.tables.change_log(ORDERS), ORDERS.keys), ORDERS.name)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if neither side were small
    session.conf.set("spark.sql.adaptive.enabled", "false")
    assert table.attach(session).count() == ctx.tables.replica(ORDERS).count()
    plan = table.merged(session.read.parquet(staged.path), mode)._jdf.queryExecution().executedPlan()
    shuffled = list(exchanges(plan))
    assert "Bucketed: true" in plan.toString()
    assert shuffled and not any("Bucketed: true" in part for part in shuffled)
