"""Sales totals per customer state, kept in step with the targets by their changes alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(24,2)"


def state_totals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``State``, ``orders`` and ``TotalAmount``; orders without a known state form one group with NULL."""
    states = customers.select("CustomerID", "State")
    rows = orders.select("CustomerID", "TotalAmount").groupBy("CustomerID")
    # Per customer first: a customer with very many orders joins as one row.
    per_customer = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("TotalAmount").alias("amount"))
    totals = per_customer.join(states, "CustomerID", "left").groupBy("State")
    return totals.agg(F.sum("n").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("TotalAmount"))


def touched_orders(orders: DataFrame, order_keys: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Orders that changed themselves or belong to a customer who did."""
    own = orders.join(order_keys.select("OrderID"), "OrderID", "left_semi")
    others = orders.join(order_keys.select("OrderID"), "OrderID", "left_anti")
    return own.unionByName(others.join(customer_keys.select("CustomerID"), "CustomerID", "left_semi").select(*own.columns))


def refreshed_totals(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``stored`` totals with those of the touched orders ``before`` taken out and ``after`` put in.

    Adds ``orders_change`` and ``amount_change``.  A state whose last order went keeps a row of zeros.
    """

    def signed(df: DataFrame, sign: int, change: bool) -> DataFrame:
        orders, amount = F.col("orders") * sign, F.col("TotalAmount") * sign
        parts = [c if change else F.lit(0) for c in (orders, amount)]
        return df.select("State", orders.alias("o"), amount.cast(AMOUNT).alias("a"), parts[0].cast("long").alias("oc"), parts[1].cast(AMOUNT).alias("ac"))

    rows = signed(stored, 1, False).unionByName(signed(before, -1, True)).unionByName(signed(after, 1, True))
    sums = {"orders": ("o", "bigint"), "TotalAmount": ("a", AMOUNT), "orders_change": ("oc", "bigint"), "amount_change": ("ac", AMOUNT)}
    return rows.groupBy("State").agg(*[F.sum(c).cast(kind).alias(name) for name, (c, kind) in sums.items()])
