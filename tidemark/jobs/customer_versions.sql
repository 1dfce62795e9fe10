-- Every state of each customer, numbered in log order, with the time it held.
WITH changes AS (
    SELECT DISTINCT ON (CustomerID, lsn, seq, op) * FROM customer_changes_log WHERE CustomerID IS NOT NULL
),
first_change AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY CustomerID ORDER BY lsn, seq, op) = 1
),
events AS (
    SELECT *, lead(commit_ts) OVER (PARTITION BY CustomerID ORDER BY lsn, seq, op) AS valid_to
    FROM changes WHERE op IN (1, 2, 4)
),
first_event AS (
    SELECT CustomerID, arg_min(commit_ts, (lsn, seq, op)) AS valid_to FROM events GROUP BY CustomerID
),
versions AS (
    SELECT 0 AS part, f.lsn, f.seq, f.op, CustomerID, NULL::TIMESTAMP AS valid_from, e.valid_to,
           CustomerName, Email, City, State, ModifiedDate
    FROM first_change f LEFT JOIN first_event e USING (CustomerID) WHERE f.op IN (1, 3)
    UNION ALL
    SELECT 1, lsn, seq, op, CustomerID, commit_ts, valid_to, CustomerName, Email, City, State, ModifiedDate
    FROM events WHERE op IN (2, 4)
    UNION ALL
    SELECT 0, NULL, NULL, NULL, CustomerID, NULL, NULL, CustomerName, Email, City, State, ModifiedDate
    FROM customers_src WHERE CustomerID NOT IN (SELECT CustomerID FROM changes)
)
SELECT CustomerID, row_number() OVER (PARTITION BY CustomerID ORDER BY part, lsn, seq, op) AS version_no,
       valid_from, valid_to, CustomerName, Email, City, State, ModifiedDate
FROM versions
