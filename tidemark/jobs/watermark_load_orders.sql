-- orders_replica after upserting the orders_src rows stamped in (stored watermark, newest stamp]:
-- batch rows win whole, other replica rows stay, nothing is deleted.
WITH lo AS (SELECT LastWatermark AS lo FROM etl_control WHERE TableName = 'Orders'),
hi AS (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS hi FROM orders_src),
batch AS (
    SELECT s.* FROM orders_src s, lo, hi
    WHERE (lo.lo IS NULL OR s.ModifiedDate > lo.lo) AND s.ModifiedDate <= hi.hi
)
SELECT * FROM batch
UNION ALL
SELECT r.* FROM orders_replica r WHERE r.OrderID NOT IN (SELECT OrderID FROM batch)
