"""Constraint jobs over the source extracts, and making the order-lines extract loadable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.rows import union_all
from tidemark.jobs.context import JobContext
from tidemark.operators import checks as ck
from tidemark.sources.tables import EXTRACTS
from tidemark.spec import ALL_TABLES, BY_NAME, ORDER_ITEMS


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated key values in each extract, with row counts and distinct-row counts."""
    t = JobContext.reading(spark, folder).tables
    return union_all(
        [
            ck.check_primary_key(t.extract(s), s.keys).select(
                F.lit(EXTRACTS[s.name]).alias("TableName"),
                F.col(s.key).alias("key_value"),
                "row_count",
                "distinct_rows",
            )
            for s in ALL_TABLES
        ]
    )


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows breaking a NOT NULL rule or a length limit, one row per key and rule."""
    t = JobContext.reading(spark, folder).tables
    return union_all(
        [
            ck.check_columns(t.extract(s), s).select(F.lit(EXTRACTS[s.name]).alias("TableName"), "key_value", "rule")
            for s in ALL_TABLES
        ]
    )


def check_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows breaking a CHECK rule on prices, amounts or quantities, with the offending value."""
    t = JobContext.reading(spark, folder).tables
    return union_all(
        [
            ck.check_ranges(t.extract(s), s).select(
                F.lit(EXTRACTS[s.name]).alias("TableName"), "key_value", "rule", "value"
            )
            for s in ALL_TABLES
            if s.checks
        ]
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose parent is missing, for each declared foreign key."""
    t = JobContext.reading(spark, folder).tables
    parts = []
    for child in ALL_TABLES:
        for fk in child.foreign_keys:
            parent = BY_NAME[fk.parent_table]
            parts.append(ck.check_foreign_key(t.extract(child), child.key, t.extract(parent), fk))
    return union_all(parts)


def dedupe_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with exact repeats collapsed; keys still carrying different rows are set aside.

    Exact copies collapse by a distinct over all columns; a per-key count of the
    distinct rows then finds the conflicting keys, whose rows (every copy) are written
    to a quarantine folder.  A NULL key cannot be loaded either, so it is set aside
    too.  Returns the kept rows, one per key.
    """
    ctx = JobContext.writing(spark, folder, "dedupe_order_lines")
    kept, aside = ck.split_conflicts(ctx.tables.extract(ORDER_ITEMS), ORDER_ITEMS.keys)
    ctx.warehouse.write(aside, f"{ctx.warehouse.root}/_quarantine/{ORDER_ITEMS.name}")
    return ctx.warehouse.write(kept, ctx.warehouse.new_target_path(ORDER_ITEMS.name))
