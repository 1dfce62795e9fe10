-- Keys per label between each extract and its table's target after the strict change-capture load.
WITH bounds_c AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Customers') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
changes_c AS (
    SELECT DISTINCT c.* FROM customer_changes_log c, bounds_c b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo AND c.lsn <= b.hi
),
ordered_c AS (
    SELECT *,
           first_value(op) OVER (PARTITION BY CustomerID ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (PARTITION BY CustomerID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM changes_c
),
net_c AS (
    SELECT CASE WHEN first_op = 2 AND op IN (2, 4) THEN 'I'
                WHEN first_op IN (1, 4) AND op IN (2, 4) THEN 'U'
                WHEN first_op IN (1, 4) AND op = 1 THEN 'D' END AS tag,
           CustomerID, CustomerName, Email, City, State, ModifiedDate
    FROM ordered_c WHERE from_last = 1
),
target_c AS (
    SELECT r.* FROM customers_replica r
    WHERE r.CustomerID NOT IN (SELECT n.CustomerID FROM net_c n WHERE n.tag IN ('U', 'D'))
    UNION ALL
    SELECT CustomerID, CustomerName, Email, City, State, ModifiedDate FROM net_c
    WHERE tag = 'U' AND CustomerID IN (SELECT CustomerID FROM customers_replica)
    UNION ALL
    SELECT CustomerID, CustomerName, Email, City, State, ModifiedDate FROM net_c
    WHERE tag = 'I' AND CustomerID NOT IN (SELECT CustomerID FROM customers_replica)
),
bounds_o AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
changes_o AS (
    SELECT DISTINCT c.* FROM order_changes_log c, bounds_o b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo AND c.lsn <= b.hi
),
ordered_o AS (
    SELECT *,
           first_value(op) OVER (PARTITION BY OrderID ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (PARTITION BY OrderID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM changes_o
),
net_o AS (
    SELECT CASE WHEN first_op = 2 AND op IN (2, 4) THEN 'I'
                WHEN first_op IN (1, 4) AND op IN (2, 4) THEN 'U'
                WHEN first_op IN (1, 4) AND op = 1 THEN 'D' END AS tag,
           OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate
    FROM ordered_o WHERE from_last = 1
),
target_o AS (
    SELECT r.* FROM orders_replica r
    WHERE r.OrderID NOT IN (SELECT n.OrderID FROM net_o n WHERE n.tag IN ('U', 'D'))
    UNION ALL
    SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM net_o
    WHERE tag = 'U' AND OrderID IN (SELECT OrderID FROM orders_replica)
    UNION ALL
    SELECT OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate FROM net_o
    WHERE tag = 'I' AND OrderID NOT IN (SELECT OrderID FROM orders_replica)
),
rec_c AS (
SELECT coalesce(s.CustomerID, t.CustomerID) AS CustomerID,
       CASE WHEN s.CustomerID IS NULL THEN 'extra'
            WHEN t.CustomerID IS NULL THEN 'missing'
            WHEN s.CustomerName IS NOT DISTINCT FROM t.CustomerName AND s.Email IS NOT DISTINCT FROM t.Email
             AND s.City IS NOT DISTINCT FROM t.City AND s.State IS NOT DISTINCT FROM t.State
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM customers_src s FULL OUTER JOIN target_c t ON s.CustomerID = t.CustomerID
),
rec_o AS (
SELECT coalesce(s.OrderID, t.OrderID) AS OrderID,
       CASE WHEN s.OrderID IS NULL THEN 'extra'
            WHEN t.OrderID IS NULL THEN 'missing'
            WHEN s.CustomerID IS NOT DISTINCT FROM t.CustomerID AND s.OrderDate IS NOT DISTINCT FROM t.OrderDate
             AND s.Status IS NOT DISTINCT FROM t.Status AND s.TotalAmount IS NOT DISTINCT FROM t.TotalAmount
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM orders_src s FULL OUTER JOIN target_o t ON s.OrderID = t.OrderID
)
SELECT 'Customers' AS TableName, l.label, (SELECT count(*) FROM rec_c WHERE rec_c.label = l.label) AS keys FROM (VALUES ('equal'), ('different'), ('missing'), ('extra')) AS l(label)
UNION ALL
SELECT 'Orders', l.label, (SELECT count(*) FROM rec_o WHERE rec_o.label = l.label) FROM (VALUES ('equal'), ('different'), ('missing'), ('extra')) AS l(label)
