"""A reporting table of orders with their customer's details, kept in step with both change streams.

Each batch that a target has taken in is passed on here, and only the orders that it touches
are joined again: the batch's own orders, or the orders of its customers.  They are published
as one converging delta of the reporting table.  A batch counts as done only after that, so
one that stops halfway runs again and sets the same rows once more.

The two streams take turns.  At the same time, an order and its customer could each be joined
with what the other was before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.stamps import utc_now
from tidemark.operators.staging import to_staging
from tidemark.plans.deltas import CONVERGE
from tidemark.plans.loads import publish
from tidemark.plans.store import CONTROL_SCHEMA, Warehouse
from tidemark.spec import CUSTOMERS, ORDERS, TAG, TableSpec

DETAILS = ("CustomerName", "City", "State")

SERVED_ORDERS = TableSpec(
    name="ServedOrders",
    schema=T.StructType(
        [ORDERS.schema[c] for c in ("OrderID", "OrderDate", "Status", "TotalAmount", "CustomerID")]
        + [CUSTOMERS.schema[c] for c in DETAILS]
    ),
    keys=ORDERS.keys,
    csv_kind="served_orders",
    nullable=DETAILS,
)


def with_details(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with the name, city and state of their customers, NULL where ``customers`` lacks them.

    Customers without any of these orders are left out first, so that few orders meet few customers.
    """
    named = customers.select("CustomerID", *DETAILS).join(orders.select("CustomerID").distinct(), "CustomerID", "left_semi")
    return orders.join(named, "CustomerID", "left")


@dataclass
class ServedOrders:
    """The reporting table over the Orders and Customers targets of ``warehouse``.

    Pass :meth:`take_orders` and :meth:`take_customers` to the tables' streams as ``after_batch``.
    A batch of customers reads the orders target once, however few customers changed.
    """

    warehouse: Warehouse
    now: Callable[[], dt.datetime] = utc_now
    max_deltas: int = 8

    def __post_init__(self) -> None:
        spark = self.warehouse.spark
        self._own = Warehouse(spark, f"{self.warehouse.root}/served")
        if self._own.control.latest_run() is None:
            path = self._own.new_target_path(SERVED_ORDERS.name)
            self._own.write(with_details(*map(self.warehouse.control.target, (ORDERS, CUSTOMERS))).select(*SERVED_ORDERS.columns), path)
            row = spark.createDataFrame([(SERVED_ORDERS.name, *[None] * (len(CONTROL_SCHEMA) - 1))], CONTROL_SCHEMA)
            self._own.control.bootstrap(row, {SERVED_ORDERS.name: path})

    def _publish(self, rows: DataFrame) -> None:
        staged = self._own.stage(to_staging(rows, SERVED_ORDERS), SERVED_ORDERS.name)
        if staged.rows:
            published = publish(self._own, SERVED_ORDERS, staged, CONVERGE, self.max_deltas)
            self._own.control.update(SERVED_ORDERS.name, self.now(), **published)

    def take_orders(self, batch: DataFrame) -> None:
        """Set or remove the orders of a batch that the Orders target has taken in."""
        self._publish(with_details(batch, self.warehouse.control.target(CUSTOMERS)))

    def take_customers(self, batch: DataFrame) -> None:
        """Set the details of a batch's customers on all their orders; NULL for a customer who went."""
        gone = F.col(TAG) == "D"
        changed = batch.select("CustomerID", *[F.when(~gone, F.col(c)).alias(c) for c in DETAILS])
        self._publish(self.warehouse.control.target(ORDERS).join(changed, "CustomerID").withColumn(TAG, F.lit("U")))

    def current(self) -> DataFrame:
        """The reporting table as it stands."""
        return self._own.control.target(SERVED_ORDERS)
