-- Orders replica after the strict merge of the pending net changes: D removes a present
-- key, U replaces a present key, I adds an absent key, anything else changes nothing.
WITH bounds AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
changes AS (
    SELECT DISTINCT c.* FROM order_changes_log c, bounds b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo AND c.lsn <= b.hi
),
ordered AS (
    SELECT *,
           first_value(op) OVER (PARTITION BY OrderID ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (PARTITION BY OrderID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM changes
),
net AS (
    SELECT CASE WHEN first_op = 2 AND op IN (2, 4) THEN 'I'
                WHEN first_op IN (1, 4) AND op IN (2, 4) THEN 'U'
                WHEN first_op IN (1, 4) AND op = 1 THEN 'D' END AS tag,
           OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate
    FROM ordered WHERE from_last = 1
),
target AS (
    SELECT r.* FROM orders_replica r
    WHERE r.OrderID NOT IN (SELECT n.OrderID FROM net n WHERE n.tag IN ('U', 'D'))
    UNION ALL
    SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM net
    WHERE tag = 'U' AND OrderID IN (SELECT OrderID FROM orders_replica)
    UNION ALL
    SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM net
    WHERE tag = 'I' AND OrderID NOT IN (SELECT OrderID FROM orders_replica)
)
SELECT * FROM target
