-- One strict change-capture run over Customers then Orders: distinct changes read, net rows
-- staged, and net rows the strict merge applied as inserts, updates and deletes.
WITH bounds_c AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Customers') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
window_c AS (
    SELECT DISTINCT c.* FROM customer_changes_log c, bounds_c b WHERE c.op <> 3 AND c.lsn > b.lo AND c.lsn <= b.hi
),
ordered_c AS (
    SELECT *,
           first_value(op) OVER (PARTITION BY CustomerID ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (PARTITION BY CustomerID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM window_c WHERE op IN (1, 2, 4)
),
net_c AS (
    SELECT * FROM (
        SELECT CASE WHEN first_op = 2 AND op IN (2, 4) THEN 'I'
                    WHEN first_op IN (1, 4) AND op IN (2, 4) THEN 'U'
                    WHEN first_op IN (1, 4) AND op = 1 THEN 'D' END AS tag, CustomerID AS k
        FROM ordered_c WHERE from_last = 1) WHERE tag IS NOT NULL
),
bounds_o AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
window_o AS (
    SELECT DISTINCT c.* FROM order_changes_log c, bounds_o b WHERE c.op <> 3 AND c.lsn > b.lo AND c.lsn <= b.hi
),
ordered_o AS (
    SELECT *,
           first_value(op) OVER (PARTITION BY OrderID ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (PARTITION BY OrderID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM window_o WHERE op IN (1, 2, 4)
),
net_o AS (
    SELECT * FROM (
        SELECT CASE WHEN first_op = 2 AND op IN (2, 4) THEN 'I'
                    WHEN first_op IN (1, 4) AND op IN (2, 4) THEN 'U'
                    WHEN first_op IN (1, 4) AND op = 1 THEN 'D' END AS tag, OrderID AS k
        FROM ordered_o WHERE from_last = 1) WHERE tag IS NOT NULL
)
SELECT 'Customers' AS TableName,
       (SELECT count(*) FROM window_c) AS rows_read,
       (SELECT count(*) FROM net_c) AS rows_staged,
       (SELECT count(*) FROM net_c WHERE tag = 'I' AND k NOT IN (SELECT CustomerID FROM customers_replica)) AS rows_inserted,
       (SELECT count(*) FROM net_c WHERE tag = 'U' AND k IN (SELECT CustomerID FROM customers_replica)) AS rows_updated,
       (SELECT count(*) FROM net_c WHERE tag = 'D' AND k IN (SELECT CustomerID FROM customers_replica)) AS rows_deleted,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'Orders' AS TableName,
       (SELECT count(*) FROM window_o) AS rows_read,
       (SELECT count(*) FROM net_o) AS rows_staged,
       (SELECT count(*) FROM net_o WHERE tag = 'I' AND k NOT IN (SELECT OrderID FROM orders_replica)) AS rows_inserted,
       (SELECT count(*) FROM net_o WHERE tag = 'U' AND k IN (SELECT OrderID FROM orders_replica)) AS rows_updated,
       (SELECT count(*) FROM net_o WHERE tag = 'D' AND k IN (SELECT OrderID FROM orders_replica)) AS rows_deleted,
       'SUCCESS' AS status, CAST(NULL AS VARCHAR) AS error
