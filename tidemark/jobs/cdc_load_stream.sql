-- Orders target once the whole log has streamed in: every order changed after the stored
-- position ends as its latest change in log order says; other replica rows stay.
WITH bounds AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders') AS lo
),
changes AS (
    SELECT DISTINCT c.* FROM order_changes_log c, bounds b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
        FROM changes) WHERE from_last = 1
)
SELECT r.* FROM orders_replica r WHERE r.OrderID NOT IN (SELECT OrderID FROM last)
UNION ALL
SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM last WHERE op IN (2, 4)
