"""Source-to-replica comparison jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import union_all
from tidemark.jobs.context import JobContext
from tidemark.operators import reconcile as rc
from tidemark.operators.changes import OP_DELETE, OP_INSERT, OP_UPDATE_AFTER
from tidemark.functions.stamps import stamp_lit
from tidemark.operators.checks import split_conflicts
from tidemark.operators.digests import changed_keys, row_hashes
from tidemark.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TAG

#: Share of keys drawn by the sampled comparison.
SAMPLE_FRACTION = 0.05


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Label every OrderID of the extract or the replica equal, different, missing or extra."""
    t = JobContext.reading(spark, folder).tables
    return rc.reconcile(t.extract(ORDERS), t.replica(ORDERS), ORDERS.keys)


def reconcile_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Label every CustomerID of the extract or the replica equal, different, missing or extra."""
    t = JobContext.reading(spark, folder).tables
    return rc.reconcile(t.extract(CUSTOMERS), t.replica(CUSTOMERS), CUSTOMERS.keys)


def reconcile_products(spark: SparkSession, folder: str) -> DataFrame:
    """Run the products watermark load, then label every ProductID of the extract or the target it wrote."""
    ctx = JobContext.writing(spark, folder, "reconcile_products")
    ctx.loader.incremental_load(PRODUCTS, ctx.tables.extract(PRODUCTS))
    return rc.reconcile(ctx.tables.extract(PRODUCTS), ctx.target(PRODUCTS), PRODUCTS.keys)


def reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per label for each extract against its replica, zero counts included."""
    t = JobContext.reading(spark, folder).tables
    return union_all(
        [
            rc.reconcile_counts(t.extract(s), t.replica(s), s.keys).select(
                F.lit(s.name).alias("TableName"), "label", "keys"
            )
            for s in (CUSTOMERS, ORDERS)
        ]
    )


def table_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys, newest stamp and money total of each extract and replica."""
    t = JobContext.reading(spark, folder).tables
    parts = []
    for spec, amount in ((CUSTOMERS, None), (ORDERS, "TotalAmount")):
        for side, df in (("source", t.extract(spec)), ("replica", t.replica(spec))):
            parts.append(
                rc.table_totals(df, spec.key, spec.modified_col, amount).select(
                    F.lit(spec.name).alias("TableName"), F.lit(side).alias("side"), "*"
                )
            )
    return union_all(parts)


def sampled_reconcile(spark: SparkSession, folder: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Estimated label counts for orders from a hashed sample of keys, scaled up by the sampling rate."""
    t = JobContext.reading(spark, folder).tables
    return rc.sampled_reconcile_counts(t.extract(ORDERS), t.replica(ORDERS), ORDERS.key, fraction)


def missed_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Replica keys gone from the source, and whether the change log recorded their delete."""
    t = JobContext.reading(spark, folder).tables
    parts = []
    for spec in (CUSTOMERS, ORDERS):
        key = spec.key
        ghosts = t.replica(spec).select(key, spec.modified_col).join(t.extract(spec).select(key), key, "left_anti")
        deleted = (
            t.change_log(spec).where(F.col("op") == OP_DELETE).select(key).distinct().withColumn("_deleted", F.lit(True))
        )
        parts.append(
            ghosts.join(deleted, key, "left").select(
                F.lit(spec.name).alias("TableName"),
                F.col(key).alias("key_value"),
                F.col(spec.modified_col).alias("ModifiedDate"),
                F.coalesce(F.col("_deleted"), F.lit(False)).alias("deleted_in_log"),
            )
        )
    return union_all(parts)


def late_stamped_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Orders changed after the stored watermark whose stamp still lies at or before it.

    A watermark load never picks these rows up.  The log is reduced to the latest
    qualifying commit per key (aggregated map-side) before it meets the extract.
    """
    ctx = JobContext.reading(spark, folder)
    mark = ctx.stored_watermark(ORDERS.name)
    if mark is None:
        return spark.createDataFrame([], "OrderID bigint, ModifiedDate timestamp_ntz, last_commit timestamp_ntz")
    w = stamp_lit(mark)
    changed = (
        ctx.tables.change_log(ORDERS)
        .where(F.col("op").isin(OP_INSERT, OP_UPDATE_AFTER) & (F.col("commit_ts") > w))
        .groupBy("OrderID")
        .agg(F.max("commit_ts").alias("last_commit"))
    )
    stale = ctx.tables.extract(ORDERS).where(F.col("ModifiedDate") <= w).select("OrderID", "ModifiedDate")
    return stale.join(changed, "OrderID").select("OrderID", "ModifiedDate", "last_commit")


def repair_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the drifted Customers, Orders and OrderItems targets back in step; one row per correction.

    Repeated order lines count once.  Keys of conflicting lines are set aside and reported in a
    table of their own; their target rows stay.
    """
    lines = {ORDER_ITEMS.name: f"{folder}/order_lines_replica.parquet"}
    ctx = JobContext.writing(spark, folder, "repair_targets", targets=lines)
    kept, aside = split_conflicts(ctx.tables.extract(ORDER_ITEMS), ORDER_ITEMS.keys)
    aside = ctx.warehouse.write(aside, f"{ctx.warehouse.root}/_quarantine/{ORDER_ITEMS.name}")
    judged = ctx.target(ORDER_ITEMS).join(aside.select(*ORDER_ITEMS.keys).distinct(), list(ORDER_ITEMS.keys), "left_anti")
    found = [
        (CUSTOMERS, ctx.loader.repair(CUSTOMERS, ctx.tables.extract(CUSTOMERS))),
        (ORDERS, ctx.loader.repair(ORDERS, ctx.tables.extract(ORDERS))),
        (ORDER_ITEMS, ctx.loader.repair(ORDER_ITEMS, kept, judged)),
    ]
    return union_all([df.select(F.lit(s.name).alias("TableName"), F.col(s.key).alias("key_value"), TAG) for s, df in found])


def changed_orders_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that came, changed or went since the replica's row hashes were stored, found without its rows."""
    ctx = JobContext.writing(spark, folder, "changed_orders_by_hash")
    stored = ctx.warehouse.write(row_hashes(ctx.tables.replica(ORDERS), ORDERS.keys), f"{ctx.warehouse.root}/_hashes/{ORDERS.name}")
    return changed_keys(stored, ctx.tables.extract(ORDERS), ORDERS.keys)
