"""Scanning and writing tables by name and format."""

from __future__ import annotations

import uuid

import pytest

from tidemark.plans.store import checkpoint_root
from tidemark.sources.tables import TableSet, table_scan, table_sink
from tidemark.spec import ORDERS


def test_scan_prunes_and_filters(spark, sf001):
    df = table_scan(spark, f"{sf001}/orders_src.parquet", columns=["OrderID", "Status"], where="Status = 'Shipped'")
    assert df.columns == ["OrderID", "Status"]
    assert df.count() == TableSet(spark, sf001).extract(ORDERS).where("Status = 'Shipped'").count()


def test_sink_matches_columns_by_name_and_never_replaces(spark, sf001):
    path = f"{checkpoint_root(spark)}/tests/sink-{uuid.uuid4().hex}"
    src = TableSet(spark, sf001).extract(ORDERS)
    shuffled = src.select(*reversed(ORDERS.columns))
    table_sink(shuffled, path, ORDERS)
    assert spark.read.parquet(path).columns == ORDERS.columns
    table_sink(shuffled.limit(3), path, ORDERS, mode="append")
    assert spark.read.parquet(path).count() == src.count() + 3
    with pytest.raises(ValueError):
        table_sink(shuffled, path, ORDERS, mode="overwrite")


def test_table_definitions():
    from tidemark.spec import ORDER_ITEMS, spec_for

    assert spec_for("OrderItems") is ORDER_ITEMS
    assert ORDER_ITEMS.payload_columns == ["OrderID", "ProductID", "Quantity", "UnitPrice", "ModifiedDate"]
    assert ORDER_ITEMS.staging_schema.fieldNames()[-1] == "CDC_Operation"
    with pytest.raises(KeyError):
        spec_for("Nope")
