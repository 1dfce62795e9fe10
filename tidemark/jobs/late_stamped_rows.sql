-- Orders whose stamp lies at or before the stored watermark although the log shows an
-- insert or update committed after it; a watermark load never picks them up.
WITH w AS (SELECT LastWatermark AS w FROM etl_control WHERE TableName = 'Orders'),
changed AS (
    SELECT OrderID, max(commit_ts) AS last_commit FROM order_changes_log, w
    WHERE op IN (2, 4) AND commit_ts > w.w GROUP BY OrderID
)
SELECT s.OrderID, s.ModifiedDate, c.last_commit
FROM orders_src s JOIN changed c USING (OrderID), w
WHERE s.ModifiedDate <= w.w
