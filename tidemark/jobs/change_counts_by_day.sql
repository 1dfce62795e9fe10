-- Distinct changes and distinct keys per table, commit day and operation code.
WITH c AS (
    SELECT DISTINCT 'Customers' AS TableName, lsn, seq, op, commit_ts, CustomerID AS k FROM customer_changes_log
    UNION ALL
    SELECT DISTINCT 'Orders', lsn, seq, op, commit_ts, OrderID FROM order_changes_log
)
SELECT TableName, CAST(commit_ts AS DATE) AS commit_day, op, count(*) AS change_rows, count(DISTINCT k) AS keys
FROM c GROUP BY ALL
