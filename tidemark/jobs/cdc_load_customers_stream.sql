-- Customers target once the whole log has streamed in: every customer changed after the stored
-- position ends as its latest change in log order says; other replica rows stay.
WITH bounds AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Customers') AS lo
),
changes AS (
    SELECT DISTINCT c.* FROM customer_changes_log c, bounds b
    WHERE c.op IN (1, 2, 4) AND c.lsn > b.lo
),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
        FROM changes) WHERE from_last = 1
)
SELECT r.* FROM customers_replica r WHERE r.CustomerID NOT IN (SELECT CustomerID FROM last)
UNION ALL
SELECT CustomerID, CustomerName, Email, City, State, ModifiedDate FROM last WHERE op IN (2, 4)
