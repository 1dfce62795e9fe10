"""Stored folders that nothing refers to any more."""

from __future__ import annotations

import os
import re

from tidemark.jobs.context import JobContext
from tidemark.plans.upkeep import unreferenced_folders
from tidemark.spec import CUSTOMERS, ORDERS


def test_only_folders_that_no_read_needs_are_listed(spark, sf0001):
    ctx = JobContext.writing(spark, sf0001, "test_upkeep")
    ctx.loader.max_deltas = 1
    end = ctx.log_end()
    ctx.loader.incremental_load(ORDERS, ctx.tables.extract(ORDERS))
    assert [r["kind"] for r in unreferenced_folders(ctx.warehouse).collect()] == []
    ctx.loader.cdc_load(ORDERS, ctx.tables.change_log(ORDERS), end)  # compacts
    ctx.loader.cdc_load(CUSTOMERS, ctx.tables.change_log(CUSTOMERS), end)
    listed = unreferenced_folders(ctx.warehouse).collect()
    assert sorted(r["kind"] for r in listed) == ["batch", "batch", "checkpoint", "checkpoint"]

    before = {s.name: sorted(ctx.target(s).collect()) for s in (CUSTOMERS, ORDERS)}
    for row in listed:  # the test's own folders: out of reach, not deleted
        path = re.sub("^file:/*", "/", row["folder"])
        assert row["bytes"] > 0 and row["files"] == len([n for n in os.listdir(path) if n.endswith(".parquet")])
        os.rename(path, f"{path}.aside")
    spark.catalog.clearCache()
    assert {s.name: sorted(ctx.target(s).collect()) for s in (CUSTOMERS, ORDERS)} == before
