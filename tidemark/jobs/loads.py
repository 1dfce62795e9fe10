"""Load jobs: full copies, watermark and change-capture loads, and runs combining them.

Jobs that write keep everything in a warehouse of their own under the session's
``spark.checkpoint.dir``; the data set's replicas and checkpoint table are read as the
starting state and never rewritten.  Each returns the new target (read back from
storage) or a report of what it did.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.lsn import parse_lsn
from tidemark.functions.stamps import stamp_lit
from tidemark.jobs.context import JobContext
from tidemark.operators.changes import net_changes
from tidemark.functions.rows import union_all
from tidemark.jobs.streams import stream_load
from tidemark.operators.checks import check_foreign_key, check_primary_key, split_conflicts
from tidemark.operators.history import state_at
from tidemark.operators import merge as mg
from tidemark.operators.merge import CONVERGE, STRICT, merge_cdc, require_unique_keys
from tidemark.operators.metrics import max_lsn_value
from tidemark.operators.reconcile import reconcile_counts
from tidemark.operators.totals import refreshed_totals, state_totals, touched_orders
from tidemark.operators.watermark import high_watermark_value, watermark_window
from tidemark.plans.bucketed import BucketedTable
from tidemark.plans.control import pending_batches
from tidemark.plans.life_cycle import run_life_cycle
from tidemark.plans.loads import NullPosition
from tidemark.plans.store import settled
from tidemark.plans.upkeep import unreferenced_folders
from tidemark.sources.tables import PRODUCTS_LOG
from tidemark.spec import ALL_TABLES, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec, spec_for

#: Files that a bucketed target lies in.  A bucket should fit a task, so large targets need more.
BUCKETS = 16


# -- change-capture loads -------------------------------------------------------------------------


def _cdc(spark: SparkSession, folder: str, job: str, spec: TableSpec, mode: str = STRICT) -> DataFrame:
    ctx = JobContext.writing(spark, folder, job)
    ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), ctx.log_end(), mode=mode)
    return ctx.target(spec)


def cdc_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Strict change-capture load of Orders up to the end of the logs; returns the new target."""
    return _cdc(spark, folder, "cdc_load_orders", ORDERS)


def cdc_load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Strict change-capture load of Customers up to the end of the logs; returns the new target."""
    return _cdc(spark, folder, "cdc_load_customers", CUSTOMERS)


def cdc_load_converge(spark: SparkSession, folder: str) -> DataFrame:
    """Orders load in which every changed key ends as its last change says, repairing replica drift."""
    return _cdc(spark, folder, "cdc_load_converge", ORDERS, mode=CONVERGE)


def cdc_load_customers_converge(spark: SparkSession, folder: str) -> DataFrame:
    """Customers load in which every changed key ends as its last change says, repairing replica drift."""
    return _cdc(spark, folder, "cdc_load_customers_converge", CUSTOMERS, mode=CONVERGE)


def cdc_load_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """The strict Orders load into a target that is bucketed by its key and never shuffled; returns the new target."""
    ctx = JobContext.writing(spark, folder, "cdc_load_bucketed")
    stored = ctx.stored_position(ORDERS.name)
    if stored is None:
        raise NullPosition("Orders has no stored log position")
    table = BucketedTable.write(ctx.tables.replica(ORDERS), ORDERS, f"{ctx.warehouse.root}/bucketed", BUCKETS)
    net = net_changes(ctx.tables.change_log(ORDERS), ORDERS.keys, parse_lsn(stored), ctx.log_end())
    return table.merge(ctx.warehouse.stage(net, ORDERS.name).frame).attach(spark)


def replica_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and amounts per status in the orders replica once pending changes are merged strictly.

    Read-only: the merged replica is planned, not written; the net change set is shared
    by the merge's branches through exchange reuse.
    """
    ctx = JobContext.reading(spark, folder)
    stored = ctx.stored_position("Orders")
    if stored is None:
        raise NullPosition("Orders has no stored log position")
    net = net_changes(ctx.tables.change_log(ORDERS), ORDERS.keys, parse_lsn(stored), ctx.log_end())
    merged = merge_cdc(ctx.tables.replica(ORDERS), net, ORDERS.keys, mode=STRICT)
    return merged.groupBy("Status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalAmount").cast("decimal(24,2)").alias("TotalAmount")
    )


def cdc_replay_after_crash(
    spark: SparkSession, folder: str, crash_before: dt.datetime = dt.datetime(2024, 6, 15)
) -> DataFrame:
    """Recover from a run that merged its window but stopped before saving its position.

    Run one applies ``(L, M]`` (M: the last position committed before ``crash_before``) and
    stops before its checkpoint: its data is in the target, its position is not.  Run two
    starts again from L, reads a later end H and applies ``(L, H]`` to run one's result.
    Both use the converging merge with cancelled keys kept, so each changed key ends as its
    last change says, however often its changes are applied.
    """
    ctx = JobContext.writing(spark, folder, "cdc_replay_after_crash")
    logs = ctx.tables.change_logs()
    early = max_lsn_value([log.where(F.col("commit_ts") < stamp_lit(crash_before)) for log in logs.values()])
    log = ctx.tables.change_log(ORDERS)
    ctx.loader.cdc_load(ORDERS, log, early, mode=CONVERGE, save_position=False)
    ctx.loader.cdc_load(ORDERS, log, ctx.log_end(), mode=CONVERGE)
    return ctx.target(ORDERS)


def cdc_load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One change-capture run over every checkpointed table with a shared end; one report row per table."""
    ctx = JobContext.writing(spark, folder, "cdc_load_all_tables")
    names = [r["TableName"] for r in ctx.warehouse.control.current().select("TableName").collect()]
    order = [s for s in ALL_TABLES if s.name in names]
    results = ctx.loader.cdc_load_all(order, ctx.tables.change_logs(), ctx.log_end())
    rows = ctx.warehouse.control.rows()
    report = [
        (
            r.table,
            r.outcome,
            rows[r.table]["LastProcessedLSN"],
            r.rows_staged if r.outcome == "applied" else 0,
        )
        for r in results
    ]
    schema = "TableName string, outcome string, new_position string, net_rows bigint"
    return spark.createDataFrame(report, schema)


def watermark_load_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One watermark run over every checkpointed table; one report row per table.

    A table whose batch repeats a key fails: its target and checkpoint stay as they were.
    """
    lines = {ORDER_ITEMS.name: f"{folder}/order_lines_replica.parquet"}
    ctx = JobContext.writing(spark, folder, "watermark_load_all_tables", targets=lines)
    ctx.loader.outcomes = True
    order = [s for s in ALL_TABLES if s.name in ctx.warehouse.control.rows()]
    results = ctx.loader.incremental_load_all(order, {s.name: ctx.tables.extract(s) for s in order})
    rows = ctx.warehouse.control.rows()
    report = [
        (r.table, r.outcome, r.rows_staged, r.inserted or 0, r.updated or 0, ctx.target(s).count(), rows[r.table]["LastWatermark"])
        for s, r in zip(order, results)
    ]
    schema = (
        "TableName string, outcome string, staged_rows bigint, inserted_rows bigint, updated_rows bigint, "
        "target_rows bigint, new_watermark timestamp_ntz"
    )
    return spark.createDataFrame(report, schema)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows read, staged and applied by one strict run over Customers then Orders, from the metrics it recorded."""
    ctx = JobContext.writing(spark, folder, "run_metrics", pipeline="cdc_customers_orders")
    ctx.loader.outcomes = True
    hi = ctx.log_end()
    for spec in (CUSTOMERS, ORDERS):
        ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), hi)
    return ctx.warehouse.metrics().select(
        "TableName", "rows_read", "rows_staged", "rows_inserted", "rows_updated", "rows_deleted", "status", "error"
    )


def metrics_of_every_load(spark: SparkSession, folder: str) -> DataFrame:
    """What a full load, a watermark run, a change-capture run and a stream did to each table.

    Each starts from the given tables and goes on after a table's failure.  The figures come
    from the metrics that the loads record, a row per load or stream batch.
    """

    def context(run: str) -> JobContext:
        lines = {ORDER_ITEMS.name: f"{folder}/order_lines_replica.parquet"}
        return JobContext.writing(spark, folder, f"metrics_of_every_load/{run}", pipeline=run, targets=lines)

    runs = {run: context(run) for run in ("full_load", "watermark_load", "cdc_load", "cdc_stream")}
    tables = runs["full_load"].tables
    extracts = {s.name: tables.extract(s) for s in ALL_TABLES}
    full = runs["full_load"]
    copies = full.loader.full_load(extracts, ALL_TABLES, f"{full.warehouse.root}/full")
    left = [("full_load", r["TableName"], r["RowsWritten"] if r["TargetPath"] else None) for r in copies]

    runs["cdc_load"].loader.outcomes = True
    results = {
        "watermark_load": runs["watermark_load"].loader.incremental_load_all(ALL_TABLES, extracts),
        "cdc_load": runs["cdc_load"].loader.cdc_load_all(ALL_TABLES, tables.change_logs(), runs["cdc_load"].log_end()),
        "cdc_stream": [stream_load(runs["cdc_stream"], spec) for spec in (CUSTOMERS, ORDERS)],
    }
    for run, loads in results.items():
        for r in loads:
            rows = None if r.outcome == "failed" else runs[run].target(spec_for(r.table)).count()
            left.append((run, r.table, rows))

    recorded = union_all([ctx.warehouse.metrics() for ctx in runs.values()])
    failed = F.max(F.col("status") == "FAILED")
    told = recorded.groupBy(F.col("PipelineName").alias("run"), "TableName").agg(
        F.when(failed, "FAILED").otherwise(F.max("status")).alias("status"),
        F.when(failed & (F.first("PipelineName") == "cdc_stream"), 0).otherwise(F.sum("rows_read")).alias("rows_read"),
    )
    after = spark.createDataFrame(left, "run string, TableName string, target_rows bigint")
    return after.join(told, ["run", "TableName"], "left").select(  # a stream without arrivals records nothing
        "run",
        "TableName",
        F.coalesce("status", F.lit("SUCCESS")).alias("status"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        "target_rows",
    )


def cdc_load_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Strict change capture over Customers, Products and Orders, taking in Products for the first time.

    Products has no target, so its source is first rebuilt as it stood at the position of
    Orders.  That copy and position are stored, and its changes follow like those of the others.
    """
    ctx = JobContext.writing(spark, folder, "cdc_load_with_products")
    ctx.loader.outcomes = True
    control, logs = ctx.warehouse.control, {**ctx.tables.change_logs(), PRODUCTS.name: ctx.tables.table(PRODUCTS_LOG)}
    end, position = max_lsn_value(logs), control.row(ORDERS.name)["LastProcessedLSN"]
    if position is None:
        raise NullPosition("Orders has no stored log position")
    path = ctx.warehouse.new_target_path(PRODUCTS.name)
    ctx.warehouse.write(state_at(ctx.tables.extract(PRODUCTS), logs[PRODUCTS.name], PRODUCTS, position), path)
    control.update(PRODUCTS.name, ctx.loader.now, lsn=position, target_path=path)
    report = []
    for spec in (CUSTOMERS, PRODUCTS, ORDERS):
        before = ctx.target(spec).count()
        done = ctx.loader.cdc_load(spec, logs[spec.name], end)
        changed = (done.inserted or 0, done.updated or 0, done.deleted or 0)
        report.append((spec.name, before, *changed, ctx.target(spec).count(), control.row(spec.name)["LastProcessedLSN"]))
    schema = (
        "TableName string, start_rows bigint, rows_inserted bigint, rows_updated bigint, rows_deleted bigint, "
        "target_rows bigint, new_position string"
    )
    return spark.createDataFrame(report, schema)


def replica_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows whose parent is missing after the change-capture loads, and whether the source has both.

    A parent that the source still has was lost in replication.  A child that the source no
    longer has was left behind.
    """
    ctx = JobContext.writing(spark, folder, "replica_orphans")
    end = ctx.log_end()
    for spec in (CUSTOMERS, ORDERS):
        ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), end)
    targets = {s.name: ctx.target(s) for s in (CUSTOMERS, ORDERS)}
    targets[ORDER_ITEMS.name] = ctx.tables.table("order_lines_replica")
    found = []
    for spec in (ORDERS, ORDER_ITEMS):
        for fk in spec.foreign_keys:
            if fk.parent_table in targets:
                orphans = settled(check_foreign_key(targets[spec.name], spec.key, targets[fk.parent_table], fk), "orphans")
                parents = _held(ctx.tables.extract(spec_for(fk.parent_table)), fk.parent_column, orphans, "parent_key")
                children = _held(ctx.tables.extract(spec), spec.key, orphans, "child_key")
                found.append(orphans.join(parents, "parent_key", "left").join(children, "child_key", "left"))
    flags = [F.coalesce(f"{c}_held", F.lit(False)).alias(n) for c, n in (("parent_key", "parent_in_source"), ("child_key", "child_in_source"))]
    return union_all(found).select("constraint_name", "child_key", "parent_key", *flags)


def _held(table: DataFrame, column: str, wanted: DataFrame, name: str) -> DataFrame:
    """The values ``name`` of ``wanted`` that a table's column holds, each once and marked."""
    keys = table.select(F.col(column).alias(name)).join(wanted.select(name), name, "left_semi").distinct()
    return keys.withColumn(f"{name}_held", F.lit(True))


def refresh_state_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the sales totals per customer state up to date after a change-capture run, and tell how they moved.

    Only orders that changed, or whose customer did, are counted again.  The totals are
    stored for the next run.
    """
    ctx = JobContext.writing(spark, folder, "refresh_state_sales")
    path, end = f"{ctx.warehouse.root}/state_sales", ctx.log_end()
    old = {s.name: ctx.target(s) for s in (CUSTOMERS, ORDERS)}
    stored = ctx.warehouse.write(state_totals(old[ORDERS.name], old[CUSTOMERS.name]), f"{path}/before")
    keys = {}
    for spec in (CUSTOMERS, ORDERS):
        ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), end)
        batches = [spark.read.schema(spec.staging_schema).parquet(d.path) for d in ctx.warehouse.control.deltas(spec)]
        keys[spec.name] = union_all([b.select(*spec.keys) for b in [*batches, old[spec.name].limit(0)]]).distinct()
    touched = [
        state_totals(touched_orders(orders, keys[ORDERS.name], keys[CUSTOMERS.name]), customers)
        for orders, customers in ((old[ORDERS.name], old[CUSTOMERS.name]), (ctx.target(ORDERS), ctx.target(CUSTOMERS)))
    ]
    return ctx.warehouse.write(refreshed_totals(stored, *touched), f"{path}/after")


def replication_life_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts per table after the full load, the watermark load and the change-capture load.

    The full load copies the source as it stood at the stored position, so that the later
    loads go on from there.
    """
    ctx = JobContext.writing(spark, folder, "replication_life_cycle")
    out = []
    for spec in (CUSTOMERS, ORDERS):
        position = ctx.warehouse.control.row(spec.name)["LastProcessedLSN"]
        if position is None:
            raise NullPosition(f"{spec.name} has no stored log position")
        extract, log = ctx.tables.extract(spec), ctx.tables.change_log(spec)
        copied = state_at(extract, log, spec, position)
        out.append(run_life_cycle(ctx.loader, spec, copied, position, extract, log, ctx.log_end()))
    return union_all(out)


def compaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """What reads of each table must replay after a watermark run and a change-capture run, to decide when to compact."""
    ctx = JobContext.writing(spark, folder, "compaction_report")
    end = ctx.log_end()
    for spec in (CUSTOMERS, ORDERS):
        ctx.loader.incremental_load(spec, ctx.tables.extract(spec))
        ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), end)
    return pending_batches(ctx.warehouse.control.stored())


def unreferenced_state(spark: SparkSession, folder: str) -> DataFrame:
    """Folders that nothing current refers to after loads that compact, so that the caller can delete them."""
    ctx = JobContext.writing(spark, folder, "unreferenced_state")
    ctx.loader.max_deltas = 1
    end = ctx.log_end()
    for spec in (CUSTOMERS, ORDERS):
        ctx.loader.incremental_load(spec, ctx.tables.extract(spec))
        ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), end)
    return unreferenced_folders(ctx.warehouse)


def cdc_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Catch the orders replica up one commit day at a time, committing after each day."""
    ctx = JobContext.writing(spark, folder, "cdc_catch_up")
    ctx.loader.metrics = False
    ctx.loader.cdc_catch_up(ORDERS, ctx.tables.change_log(ORDERS), ctx.log_end())
    return ctx.target(ORDERS)


def cdc_then_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Strict change-capture loads of Customers and Orders, then label counts of each new target against its extract."""
    ctx = JobContext.writing(spark, folder, "cdc_then_reconcile")
    hi = ctx.log_end()
    out = None
    for spec in (CUSTOMERS, ORDERS):
        ctx.loader.cdc_load(spec, ctx.tables.change_log(spec), hi)
        counts = reconcile_counts(ctx.tables.extract(spec), ctx.target(spec), spec.keys)
        part = counts.select(F.lit(spec.name).alias("TableName"), "label", "keys")
        out = part if out is None else out.unionByName(part)
    return out


# -- watermark loads ------------------------------------------------------------------------------


def _watermark(spark: SparkSession, folder: str, job: str, spec: TableSpec) -> JobContext:
    ctx = JobContext.writing(spark, folder, job)
    ctx.loader.incremental_load(spec, ctx.tables.extract(spec))
    return ctx


def watermark_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders stamped after the stored watermark; advance the Orders watermark only."""
    return _watermark(spark, folder, "watermark_load_orders", ORDERS).target(ORDERS)


def watermark_load_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert customers stamped after the stored watermark; advance the Customers watermark only."""
    return _watermark(spark, folder, "watermark_load_customers", CUSTOMERS).target(CUSTOMERS)


def watermark_load_products(spark: SparkSession, folder: str) -> DataFrame:
    """First watermark load of products: a NULL watermark stages every row into an empty target."""
    return _watermark(spark, folder, "watermark_load_products", PRODUCTS).target(PRODUCTS)


def watermark_then_cdc(spark: SparkSession, folder: str) -> DataFrame:
    """One orders target fed by the watermark load and then the strict change-capture load."""
    ctx = _watermark(spark, folder, "watermark_then_cdc", ORDERS)
    ctx.loader.cdc_load(ORDERS, ctx.tables.change_log(ORDERS), ctx.log_end())
    return ctx.target(ORDERS)


def watermark_load_then_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts of the watermark-loaded orders target against the extract."""
    ctx = _watermark(spark, folder, "watermark_load_then_reconcile", ORDERS)
    return reconcile_counts(ctx.tables.extract(ORDERS), ctx.target(ORDERS), ORDERS.keys)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the whole customers extract into the customers replica; nothing is deleted."""
    ctx = JobContext.writing(spark, folder, "merge_upsert")
    staged = ctx.warehouse.stage(ctx.tables.extract(CUSTOMERS).select(*CUSTOMERS.columns), CUSTOMERS.name)
    require_unique_keys(staged.frame, CUSTOMERS.keys, "staged Customers batch")
    merged = mg.merge_upsert(ctx.tables.replica(CUSTOMERS), staged.frame, CUSTOMERS.keys, staged_rows=staged.rows)
    return ctx.warehouse.write(merged, ctx.warehouse.new_target_path(CUSTOMERS.name))


def order_lines_dedupe_then_load(spark: SparkSession, folder: str) -> DataFrame:
    """Make the order-lines extract loadable, then run the OrderItems watermark load on it.

    Exact repeats collapse and keys that still hold different rows are set aside (see
    ``dedupe_order_lines``); the remaining rows stamped after the stored OrderItems
    watermark are upserted into the OrderItems target and the watermark advances.  The
    raw extract would fail the staged-batch key guard.
    """
    ctx = JobContext.writing(spark, folder, "order_lines_dedupe_then_load")
    kept, aside = split_conflicts(ctx.tables.extract(ORDER_ITEMS), ORDER_ITEMS.keys)
    ctx.warehouse.write(aside, f"{ctx.warehouse.root}/_quarantine/{ORDER_ITEMS.name}")
    ctx.loader.incremental_load(ORDER_ITEMS, kept)
    return ctx.target(ORDER_ITEMS)


def staged_batch_guard(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated keys in the staged order-line batch; any row blocks the merge and checkpoint.

    When the batch is clean the upsert and watermark advance go ahead and the report
    is empty.
    """
    ctx = JobContext.writing(spark, folder, "staged_batch_guard")
    lines = ctx.tables.extract(ORDER_ITEMS)
    lo = ctx.warehouse.control.row(ORDER_ITEMS.name)["LastWatermark"]
    hi = high_watermark_value(lines, ORDER_ITEMS.modified_col)
    staged = ctx.warehouse.stage(
        watermark_window(lines, ORDER_ITEMS.modified_col, lo, hi).select(*ORDER_ITEMS.columns), ORDER_ITEMS.name
    )
    report = ctx.warehouse.write(
        check_primary_key(staged.frame, ORDER_ITEMS.keys), f"{ctx.warehouse.root}/_guard/{ORDER_ITEMS.name}"
    )
    if report.limit(1).count() == 0:
        merged = mg.merge_upsert(ctx.target(ORDER_ITEMS), staged.frame, ORDER_ITEMS.keys, staged_rows=staged.rows)
        path = ctx.warehouse.new_target_path(ORDER_ITEMS.name)
        ctx.warehouse.write(merged, path)
        ctx.warehouse.control.update(ORDER_ITEMS.name, ctx.loader.now, watermark=hi, target_path=path)
    return report


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the four extracts into new target tables, refusing a table with NULL or repeated keys."""
    ctx = JobContext.writing(spark, folder, "full_load")
    sources = {s.name: ctx.tables.extract(s) for s in ALL_TABLES}
    rows = ctx.loader.full_load(sources, ALL_TABLES, f"{ctx.warehouse.root}/full")
    schema = T.StructType(
        [
            T.StructField("TableName", T.StringType()),
            T.StructField("RowsRead", T.LongType()),
            T.StructField("RowsWritten", T.LongType()),
            T.StructField("Status", T.StringType()),
        ]
    )
    return spark.createDataFrame([(r["TableName"], r["RowsRead"], r["RowsWritten"], r["Status"]) for r in rows], schema)


__all__ = [
    "cdc_catch_up",
    "cdc_load_all_tables",
    "cdc_load_bucketed",
    "cdc_load_converge",
    "cdc_load_customers",
    "cdc_load_customers_converge",
    "cdc_load_orders",
    "cdc_load_with_products",
    "cdc_replay_after_crash",
    "cdc_then_reconcile",
    "compaction_report",
    "full_load",
    "merge_upsert",
    "metrics_of_every_load",
    "order_lines_dedupe_then_load",
    "refresh_state_sales",
    "replica_orders_by_status",
    "replica_orphans",
    "replication_life_cycle",
    "run_metrics",
    "staged_batch_guard",
    "watermark_load_all_tables",
    "watermark_load_customers",
    "watermark_load_orders",
    "watermark_load_products",
    "watermark_load_then_reconcile",
    "watermark_then_cdc",
]
