-- orders_replica where every order changed in (stored position, end of both logs] ends as
-- its last change says: a delete leaves the key absent, an insert or update sets its row.
WITH bounds AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
changes AS (
    SELECT DISTINCT c.* FROM order_changes_log c, bounds b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo AND c.lsn <= b.hi
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY OrderID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
        FROM changes) WHERE from_last = 1
)
SELECT r.* FROM orders_replica r WHERE r.OrderID NOT IN (SELECT OrderID FROM last)
UNION ALL
SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM last WHERE op IN (2, 4)
