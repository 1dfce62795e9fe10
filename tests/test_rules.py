"""Constraint checks, stamping, watermark bounds and a hot key, on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators import checks as ck
from tidemark.operators import dml
from tidemark.operators.changes import net_changes
from tidemark.operators.metrics import duplicate_change_rows, row_counts
from tidemark.operators.watermark import high_watermark, watermark_report, watermark_window
from tidemark.spec import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

T0 = dt.datetime(2024, 1, 1)


def test_column_rules(spark):
    # Made-up customer rows for the test.
    rows = [
        (1, "x" * 100, None, None, None, T0),  # a 100-character name and NULL email pass
        (2, "y" * 101, "e@example.com", "C", "S", T0),  # a 101-character name fails
        (3, None, "e" * 151, "C", "S", None),  # three broken rules in one row
        (3, None, "e" * 151, "C", "S", None),  # a repeated row reports once
    ]
    df = spark.createDataFrame(rows, CUSTOMERS.schema)
    got = sorted((r["key_value"], r["rule"]) for r in ck.check_columns(df, CUSTOMERS).collect())
    assert got == [
        (2, "max_length:CustomerName"),
        (3, "max_length:Email"),
        (3, "not_null:CustomerName"),
        (3, "not_null:ModifiedDate"),
    ]


def test_length_counts_characters_not_bytes(spark):
    name = "ü" * 100  # 200 bytes in UTF-8, 100 characters
    df = spark.createDataFrame([(1, name, None, None, None, T0)], CUSTOMERS.schema)
    assert ck.check_columns(df, CUSTOMERS).count() == 0


def test_range_rules(spark):
    products = spark.createDataFrame(
        [(1, "free", None, Decimal("0.00"), T0), (2, "neg", None, Decimal("-1.00"), T0), (3, "unknown", None, None, T0)],
        PRODUCTS.schema,
    )
    assert [(r["key_value"], r["rule"], r["value"]) for r in ck.check_ranges(products, PRODUCTS).collect()] == [
        (2, "price_nonnegative", Decimal("-1.00"))
    ]
    lines = spark.createDataFrame(
        [(1, 1, 1, 0, Decimal("1.00"), T0), (2, 1, 1, 1, Decimal("-0.01"), T0), (3, 1, 1, None, None, T0)],
        ORDER_ITEMS.schema,
    )
    got = sorted((r["key_value"], r["rule"]) for r in ck.check_ranges(lines, ORDER_ITEMS).collect())
    assert got == [(1, "quantity_positive"), (2, "unitprice_nonnegative")]


def test_primary_key_report(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    got = {(r["k"], r["row_count"], r["distinct_rows"]) for r in ck.check_primary_key(df, ["k"]).collect()}
    assert got == {(1, 2, 1), (2, 2, 2), (None, 2, 1)}


def test_foreign_keys_skip_null_children_and_repeats(spark):
    orders = spark.createDataFrame([(10, 1), (11, 99), (11, 99), (12, None), (13, 99)], "OrderID bigint, CustomerID bigint")
    customers = spark.createDataFrame([(1,)], "CustomerID bigint")
    fk = ORDERS.foreign_keys[0]
    got = sorted(tuple(r) for r in ck.check_foreign_key(orders, "OrderID", customers, fk).collect())
    assert got == [("fk_orders_customer", 11, 99), ("fk_orders_customer", 13, 99)]


def test_update_stamps_unless_the_stamp_is_assigned(spark):
    now = dt.datetime(2024, 7, 1)
    set_by_hand = dt.datetime(2020, 5, 5)
    df = spark.createDataFrame(
        [(1, "A", None, "Same", "S", T0), (2, "B", None, "Old", "S", T0), (3, "C", None, "Old", None, T0)],
        CUSTOMERS.schema,
    )
    stamped = {r["CustomerID"]: (r["City"], r["ModifiedDate"]) for r in dml.update_rows(
        df, F.col("State") == "S", {"City": "Same"}, CUSTOMERS, now).collect()}
    assert stamped == {1: ("Same", now), 2: ("Same", now), 3: ("Old", T0)}  # no-op update still stamped; NULL State not matched
    kept = {r["CustomerID"]: r["ModifiedDate"] for r in dml.update_rows(
        df, "CustomerID = 2", {"City": "X", "ModifiedDate": set_by_hand}, CUSTOMERS, now).collect()}
    assert kept[2] == set_by_hand
    keys = spark.createDataFrame([(1,), (1,)], "CustomerID bigint")
    touched = {r["CustomerID"]: r["ModifiedDate"] for r in dml.touch_modified(df, keys, ["City"], CUSTOMERS, now).collect()}
    assert touched == {1: now, 2: T0, 3: T0}


def test_delete_keeps_rows_whose_condition_is_null(spark):
    df = spark.createDataFrame([(1, None), (2, "Cancelled"), (3, "Open")], "OrderID bigint, Status string")
    assert sorted(r["OrderID"] for r in dml.delete_rows(df, F.col("Status") == "Cancelled").collect()) == [1, 3]


def test_watermark_bounds_for_empty_and_microsecond_stamps(spark):
    empty = spark.createDataFrame([], ORDERS.schema)
    assert high_watermark(empty, "ModifiedDate").first()[0] == dt.datetime(1900, 1, 1)
    assert watermark_report(empty, "ModifiedDate").first()[0] is None
    micro = dt.datetime(2024, 6, 30, 23, 59, 59, 999999)
    rows = spark.createDataFrame([(1, micro), (2, micro.replace(microsecond=999000))], "k bigint, ModifiedDate timestamp_ntz")
    top = high_watermark(rows, "ModifiedDate").first()[0]
    assert top == micro  # full precision: a bound cut to milliseconds would drop the newest row
    assert watermark_window(rows, "ModifiedDate", micro.replace(microsecond=999000), top).count() == 1
    assert watermark_report(rows, "ModifiedDate").first()[0] == "2024-06-30 23:59:59.999"
    assert watermark_window(rows, "ModifiedDate", None, top).count() == 2


def test_hot_key_with_a_third_of_the_log(spark):
    """One key holding a third of all changes nets like any other, and copies do not matter."""
    n = 30_000
    log = spark.range(n).select(
        F.lit(bytearray(10)).alias("z"),
        F.col("id"),
    ).select(
        F.unhex(F.lpad(F.hex(F.col("id") + 1), 20, "0")).alias("lsn"),
        F.lit(0).cast("bigint").alias("seq"),
        F.when(F.col("id") < 3, 2).otherwise(4).cast("int").alias("op"),
        F.lit(T0).cast("timestamp_ntz").alias("commit_ts"),
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100).cast("bigint").alias("k"),
        F.col("id").cast("string").alias("v"),
    )
    doubled = log.unionByName(log.where(F.col("k") == 7))
    out = {r["k"]: (r["CDC_Operation"], r["v"]) for r in net_changes(doubled, ["k"]).collect()}
    assert out[7] == ("I", str(n - 3 if (n - 1) % 3 else n - 1))
    assert len(out) == 1 + sum(1 for i in range(n) if i % 3)
    counts = {r["TableName"]: r["RowCount"] for r in row_counts({"log": doubled}).collect()}
    assert counts == {"log": n + n // 3}
    copies = duplicate_change_rows(doubled)
    assert copies.count() == n // 3 and copies.where("identical").count() == n // 3


def test_split_conflicts_keeps_unique_and_collapsed_rows(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (3, "c"), (None, "x"), (None, "x")]
    df = spark.createDataFrame(rows, "k bigint, v string")
    kept, aside = ck.split_conflicts(df, ["k"])
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a"), (2, "b")]
    got_aside = sorted((r["k"] is None, r["k"] or 0, r["v"]) for r in aside.collect())
    assert got_aside == [(False, 3, "c"), (False, 3, "c"), (False, 3, "d"), (True, 0, "x"), (True, 0, "x")]
