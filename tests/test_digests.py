"""Comparison by checksums gives what the comparison of all rows gives, and reads less."""

from __future__ import annotations

import re

import pytest

from tidemark.jobs.context import JobContext
from tidemark.operators.changes import capture_changes
from tidemark.operators.digests import changed_keys, corrections, reconcile_counts_by_digests, row_hashes, unequal_ranges
from tidemark.operators.reconcile import reconcile_counts
from tidemark.spec import CUSTOMERS, ORDERS


@pytest.mark.parametrize("ranges", [1, 64, 100_000])
def test_label_counts_equal_a_full_comparison(spark, sf0001, ranges):
    tables = JobContext.reading(spark, sf0001).tables
    source, target = tables.extract(ORDERS), tables.replica(ORDERS)
    want = {tuple(r) for r in reconcile_counts(source, target, ORDERS.keys).collect()}
    assert {tuple(r) for r in reconcile_counts_by_digests(source, target, ORDERS.key, ranges).collect()} == want


def test_only_unequal_ranges_are_read_again(spark, tmp_path):
    df = spark.range(10_000).selectExpr("id", "CAST(NULL AS STRING) AS a", "CAST(id AS STRING) AS b")
    df.write.parquet(f"{tmp_path}/t")
    source = spark.read.parquet(f"{tmp_path}/t")
    moved = source.selectExpr("id", "IF(id = 5000, b, a) AS a", "IF(id = 5000, NULL, b) AS b")  # a NULL changes places
    mine, theirs, equal = unequal_ranges(source, moved, "id", ranges=100)
    assert mine.count() == theirs.count() == 100 and equal == 9_900
    plan = mine._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(id,5000\).*LessThanOrEqual\(id,5099\)", plan)
    assert [tuple(r) for r in corrections(source, moved, "id").collect()] == [("U", 5000, None, "5000")]
    assert corrections(source, source, "id").count() == 0 == corrections(source.limit(0), source.limit(0), "id").count()


def test_stored_hashes_find_the_keys_that_capture_finds(spark, sf0001):
    tables = JobContext.reading(spark, sf0001).tables
    before, after = tables.replica(CUSTOMERS), tables.extract(CUSTOMERS)
    captured = {(r["CustomerID"], {1: "D", 2: "I", 4: "U"}[r["op"]]) for r in capture_changes(before, after, CUSTOMERS.keys).collect() if r["op"] != 3}
    assert {tuple(r) for r in changed_keys(row_hashes(before, CUSTOMERS.keys), after, CUSTOMERS.keys).collect()} == captured


def test_a_repaired_target_equals_its_source(spark, sf0001):
    ctx = JobContext.writing(spark, sf0001, "test_repair")
    row = ctx.warehouse.control.row("Orders")
    assert ctx.loader.repair(ORDERS, ctx.tables.extract(ORDERS)).count() > 0
    counts = {r["label"]: r["keys"] for r in reconcile_counts(ctx.tables.extract(ORDERS), ctx.target(ORDERS), ORDERS.keys).collect()}
    assert counts["different"] == counts["missing"] == counts["extra"] == 0 < counts["equal"]
    assert ctx.loader.repair(ORDERS, ctx.tables.extract(ORDERS)).count() == 0
    now = ctx.warehouse.control.row("Orders")
    assert (now["LastWatermark"], now["LastProcessedLSN"]) == (row["LastWatermark"], row["LastProcessedLSN"])
