-- Every distinct pending order change except before-images, tagged D, I or U, not netted.
WITH bounds AS (
    SELECT (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders') AS lo,
           (SELECT max(lsn) FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)) AS hi
)
SELECT DISTINCT CASE c.op WHEN 1 THEN 'D' WHEN 2 THEN 'I' WHEN 4 THEN 'U' END AS CDC_Operation,
       '0x' || hex(c.lsn) AS lsn_text, c.seq, c.OrderID, c.CustomerID, c.OrderDate, c.Status, c.TotalAmount, c.ModifiedDate
FROM order_changes_log c, bounds b
WHERE c.op <> 3 AND c.lsn > b.lo AND c.lsn <= b.hi
