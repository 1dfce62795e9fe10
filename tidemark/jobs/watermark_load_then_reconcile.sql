-- Keys per label between orders_src and the watermark-loaded orders target.
WITH lo AS (SELECT LastWatermark AS lo FROM etl_control WHERE TableName = 'Orders'),
hi AS (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS hi FROM orders_src),
batch AS (
    SELECT s.* FROM orders_src s, lo, hi
    WHERE (lo.lo IS NULL OR s.ModifiedDate > lo.lo) AND s.ModifiedDate <= hi.hi
),
wm_target AS (
    SELECT * FROM batch
    UNION ALL
    SELECT r.* FROM orders_replica r WHERE r.OrderID NOT IN (SELECT OrderID FROM batch)
),
rec AS (
SELECT coalesce(s.OrderID, t.OrderID) AS OrderID,
       CASE WHEN s.OrderID IS NULL THEN 'extra'
            WHEN t.OrderID IS NULL THEN 'missing'
            WHEN s.CustomerID IS NOT DISTINCT FROM t.CustomerID AND s.OrderDate IS NOT DISTINCT FROM t.OrderDate
             AND s.Status IS NOT DISTINCT FROM t.Status AND s.TotalAmount IS NOT DISTINCT FROM t.TotalAmount
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM orders_src s FULL OUTER JOIN wm_target t ON s.OrderID = t.OrderID
)
SELECT l.label, (SELECT count(*) FROM rec WHERE rec.label = l.label) AS keys FROM (VALUES ('equal'), ('different'), ('missing'), ('extra')) AS l(label)
