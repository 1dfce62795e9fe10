"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect
import os

import pytest

from tests.oracle import duck_rows
from tidemark.jobs import reconcile

EXACT_KEYS_PER_DAY = """
SELECT 'Customers' AS TableName, CAST(commit_ts AS DATE) AS d, count(DISTINCT CustomerID) AS n FROM customer_changes_log GROUP BY 1, 2
UNION ALL
SELECT 'Orders', CAST(commit_ts AS DATE), count(DISTINCT OrderID) FROM order_changes_log GROUP BY 1, 2
"""


FOLDERS = pytest.mark.parametrize("folder_name", ["sf001", "odd"])


@FOLDERS
def test_sampled_reconcile_within_tolerance(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    with open(os.path.join(os.path.dirname(reconcile.__file__), "reconcile_orders.sql"), encoding="utf-8") as f:
        exact_sql = f.read()
    _, rows = duck_rows(folder, exact_sql)
    exact = {lab: 0 for lab in ("equal", "different", "missing", "extra")}
    for _, label, _, _ in rows:
        exact[label] += 1
    got = {r["label"]: r["est_keys"] for r in reconcile.sampled_reconcile(spark, folder).collect()}
    assert set(got) == set(exact)
    for label, n in exact.items():
        assert abs(got[label] - n) <= max(0.2 * n, 500), (label, got[label], n)


EXACT_LAGS = """
SELECT TableName, lag FROM (
    SELECT DISTINCT 'Customers' AS TableName, lsn, seq, op,
           (epoch_us(commit_ts) - epoch_us(ModifiedDate)) / 1e6 AS lag
    FROM customer_changes_log WHERE op IN (2, 4)
    UNION ALL
    SELECT DISTINCT 'Orders', lsn, seq, op, (epoch_us(commit_ts) - epoch_us(ModifiedDate)) / 1e6
    FROM order_changes_log WHERE op IN (2, 4))
"""
