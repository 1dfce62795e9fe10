"""Jobs that edit or look up source rows, and the load check counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.lsn import parse_lsn
from tidemark.functions.stamps import stamp_lit
from tidemark.jobs.context import JobContext
from tidemark.operators import dml
from tidemark.operators.changes import lsn_window
from tidemark.operators.metrics import row_counts as count_rows
from tidemark.operators.watermark import high_watermark_value
from tidemark.operators.watermark import watermark_window as window_of
from tidemark.sources.landing import parse_landing
from tidemark.sources.tables import CHANGE_LOGS, EXTRACTS, REPLICAS
from tidemark.spec import CUSTOMERS, ORDER_ITEMS, ORDERS


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every source extract, replica and change log (repeated rows included)."""
    t = JobContext.reading(spark, folder).tables
    names = list(EXTRACTS.values()) + list(REPLICAS.values()) + list(CHANGE_LOGS.values())
    return count_rows({n: t.table(n) for n in names})


def insert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the customers of the dropped CSV files into the customers table, all or nothing.

    New rows are the customer-file lines that load under the bulk-load rules.  A new
    key that already exists, or repeats among the new rows, fails the job before
    anything is written.  Returns the written table.
    """
    ctx = JobContext.writing(spark, folder, "insert_rows")
    new = parse_landing(ctx.tables.landing_lines(), (CUSTOMERS,))[CUSTOMERS.name].loaded
    table = dml.insert_rows(ctx.tables.extract(CUSTOMERS), new, CUSTOMERS, ctx.loader.now)
    return ctx.warehouse.write(table, ctx.warehouse.new_target_path(CUSTOMERS.name))


def update_rows_stamped(
    spark: SparkSession,
    folder: str,
    state: str = "Kessel",
    city: str = "Harrowmere",
    now: dt.datetime = dt.datetime(2024, 7, 1),
) -> DataFrame:
    """Move the customers of one state to a new city and stamp every matched row with ``now``."""
    customers = JobContext.reading(spark, folder).tables.extract(CUSTOMERS)
    return dml.update_rows(customers, F.col("State") == F.lit(state), {"City": city}, CUSTOMERS, now)


def delete_rows(
    spark: SparkSession,
    folder: str,
    status: str = "Cancelled",
    before: dt.datetime = dt.datetime(2020, 1, 1),
) -> DataFrame:
    """Purge cancelled orders placed before ``before``; order lines are not touched."""
    orders = JobContext.reading(spark, folder).tables.extract(ORDERS)
    cond = (F.col("Status") == F.lit(status)) & (F.col("OrderDate") < stamp_lit(before))
    return dml.delete_rows(orders, cond)


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current source details of the customers whose orders have pending changes."""
    ctx = JobContext.reading(spark, folder)
    position = parse_lsn(ctx.stored_position("Orders"))
    touched = lsn_window(ctx.tables.change_log(ORDERS), position, None).select("CustomerID")
    return dml.key_lookup(
        ctx.tables.extract(CUSTOMERS), touched, "CustomerID", ["CustomerID", "CustomerName", "Email", "City"]
    )


def watermark_window(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines the next watermark load would stage: stamped after the stored watermark, up to the newest."""
    ctx = JobContext.reading(spark, folder)
    lines = ctx.tables.extract(ORDER_ITEMS)
    lo = ctx.stored_watermark(ORDER_ITEMS.name)
    hi = high_watermark_value(lines, ORDER_ITEMS.modified_col)
    return window_of(lines, ORDER_ITEMS.modified_col, lo, hi).select(*ORDER_ITEMS.columns)
