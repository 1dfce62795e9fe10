-- The 100 orders with the most distinct changes (before-images excluded), ties by smaller key.
WITH c AS (SELECT DISTINCT lsn, seq, op, OrderID, commit_ts FROM order_changes_log WHERE op <> 3),
per_key AS (
    SELECT OrderID, count(*) AS changes, min(commit_ts) AS first_commit, max(commit_ts) AS last_commit
    FROM c GROUP BY OrderID
)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, OrderID) AS INTEGER) AS rank,
       OrderID, changes, first_commit, last_commit
FROM per_key ORDER BY changes DESC, OrderID LIMIT 100
