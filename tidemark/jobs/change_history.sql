-- The order change log newest first: one row per distinct (lsn, seq, op), every code, named.
SELECT DISTINCT '0x' || hex(lsn) AS lsn_text, seq, op,
       CASE op WHEN 1 THEN 'delete' WHEN 2 THEN 'insert' WHEN 3 THEN 'update_before' WHEN 4 THEN 'update_after' END AS operation,
       commit_ts, OrderID, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate
FROM order_changes_log
ORDER BY lsn_text DESC, seq DESC, op DESC
