-- Net Customers change set for (stored Customers position, greatest position of both logs]:
-- one row per CustomerID, tagged by its first and last change, carrying the last image.
WITH bounds AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Customers') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
),
changes AS (
    SELECT DISTINCT c.* FROM customer_changes_log c, bounds b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo AND c.lsn <= b.hi
),
ordered AS (
    SELECT *,
           first_value(op) OVER (PARTITION BY CustomerID ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (PARTITION BY CustomerID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM changes
),
tagged AS (
    SELECT CASE WHEN first_op = 2 AND op IN (2, 4) THEN 'I'
                WHEN first_op IN (1, 4) AND op IN (2, 4) THEN 'U'
                WHEN first_op IN (1, 4) AND op = 1 THEN 'D' END AS CDC_Operation,
           CustomerID, CustomerName, Email, City, State, ModifiedDate
    FROM ordered WHERE from_last = 1
)
SELECT * FROM tagged WHERE CDC_Operation IS NOT NULL
