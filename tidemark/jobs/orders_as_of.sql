-- orders_replica once every order change after the stored position and committed before
-- 2024-06-15 is applied: each changed key ends as its last such change says.
WITH lo AS (SELECT from_hex(substr(LastProcessedLSN, 3)) AS lo FROM etl_control WHERE TableName = 'Orders'),
changes AS (
    SELECT DISTINCT c.* FROM order_changes_log c, lo
    WHERE c.op IN (1, 2, 4) AND c.lsn > lo.lo AND c.commit_ts < TIMESTAMP '2024-06-15 00:00:00'
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
        FROM changes) WHERE from_last = 1
)
SELECT r.* FROM orders_replica r WHERE r.OrderID NOT IN (SELECT OrderID FROM last)
UNION ALL
SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM last WHERE op IN (2, 4)
