"""Reports on past states, read off the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import union_all
from tidemark.functions.stamps import stamp_lit
from tidemark.jobs.context import JobContext
from tidemark.operators.checks import split_conflicts
from tidemark.operators.history import change_summary, replica_faults, row_versions, versions_at
from tidemark.plans.loads import NullPosition
from tidemark.plans.store import settled
from tidemark.sources.tables import PRODUCTS_LOG
from tidemark.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every state that each customer has had, with the time it held."""
    tables = JobContext.reading(spark, folder).tables
    return row_versions(tables.extract(CUSTOMERS), tables.change_log(CUSTOMERS), CUSTOMERS)


def daily_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order and day of changes, from which the net change of any span of days follows.

    The summary is written in a folder per day, so that a later day can be added to it.
    """
    ctx = JobContext.writing(spark, folder, "daily_change_summary")
    summary = change_summary(ctx.tables.change_log(ORDERS), ORDERS.keys)
    path = f"{ctx.warehouse.root}/summary/{ORDERS.name}"
    summary.repartition("change_day", F.pmod(F.xxhash64(*ORDERS.keys), F.lit(8))).write.partitionBy("change_day").parquet(path)
    return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)


def verify_targets_by_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the Customers and Orders replicas that differ from what the logs say stood at their positions."""
    ctx = JobContext.reading(spark, folder)
    found = []
    for spec in (CUSTOMERS, ORDERS):
        position = ctx.stored_position(spec.name)
        if position is None:
            raise NullPosition(f"{spec.name} has no stored log position")
        faults = replica_faults(ctx.tables.replica(spec), ctx.tables.change_log(spec), spec, position)
        found.append(faults.select(F.lit(spec.name).alias("TableName"), F.col(spec.key).alias("key_value"), "fault", "pending"))
    return union_all(found)


def price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare what order lines were charged with the list price on the day of their order, per product.

    Repeated lines count once and conflicting ones are left out.  A line is unpriced if its
    order, its price or the list price is unknown; prices before the product log begins are.
    """
    tables = JobContext.reading(spark, folder).tables
    log = tables.table(PRODUCTS_LOG)
    kept, _ = split_conflicts(tables.extract(ORDER_ITEMS), ORDER_ITEMS.keys)
    orders = tables.extract(ORDERS).select("OrderID", "OrderDate")
    dated = kept.select("OrderItemID", "OrderID", "ProductID", "Quantity", "UnitPrice").join(orders, "OrderID", "left")
    begins = log.agg(F.min("commit_ts")).first()[0]
    log_start = F.lit(None).cast("timestamp_ntz") if begins is None else stamp_lit(begins)
    versions = settled(row_versions(tables.extract(PRODUCTS), log, PRODUCTS), "product-versions")
    known = versions.select(
        "ProductID", "version_no", F.coalesce("valid_from", log_start).alias("valid_from"), "valid_to", F.col("Price").alias("listed")
    )
    priced = versions_at(dated, known, ORDER_ITEMS.keys, PRODUCTS.keys, "OrderDate")
    over = F.col("UnitPrice") - F.col("listed")
    return priced.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(over == 0).alias("at_list"),
        F.count_if(over < 0).alias("below_list"),
        F.count_if(over > 0).alias("above_list"),
        F.count_if(over.isNull()).alias("unpriced"),
        F.coalesce(F.sum(F.col("Quantity") * over), F.lit(0)).cast("decimal(38,2)").alias("difference"),
    )
