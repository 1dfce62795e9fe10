-- customers_replica after upserting the customers_src rows stamped in (stored watermark, newest stamp]:
-- batch rows win whole, other replica rows stay, nothing is deleted.
WITH lo AS (SELECT LastWatermark AS lo FROM etl_control WHERE TableName = 'Customers'),
hi AS (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS hi FROM customers_src),
batch AS (
    SELECT s.* FROM customers_src s, lo, hi
    WHERE (lo.lo IS NULL OR s.ModifiedDate > lo.lo) AND s.ModifiedDate <= hi.hi
)
SELECT * FROM batch
UNION ALL
SELECT r.* FROM customers_replica r WHERE r.CustomerID NOT IN (SELECT CustomerID FROM batch)
