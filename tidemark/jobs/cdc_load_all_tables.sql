-- One change-capture run over every checkpoint row with a shared end: a NULL position fails,
-- a position at the end is skipped, anything else is applied and moves to the end.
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
),
h AS (SELECT max(lsn) AS hi FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)),
runs AS (
    SELECT e.TableName, e.LastProcessedLSN,
           CASE WHEN e.LastProcessedLSN IS NULL THEN 'failed'
                WHEN from_hex(substr(e.LastProcessedLSN, 3)) = h.hi THEN 'skipped'
                ELSE 'applied' END AS outcome,
           h.hi
    FROM etl_control e, h
)
SELECT TableName, outcome,
       CASE WHEN outcome = 'failed' THEN LastProcessedLSN ELSE '0x' || hex(hi) END AS new_position,
       CASE WHEN outcome <> 'applied' THEN 0
            WHEN TableName = 'Customers' THEN (SELECT count(*) FROM net_c)
            WHEN TableName = 'Orders' THEN (SELECT count(*) FROM net_o)
            ELSE 0 END AS net_rows
FROM runs
