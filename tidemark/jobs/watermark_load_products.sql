-- First products load: the stored watermark is NULL, so every row up to the newest stamp
-- lands in an empty target.
WITH lo AS (SELECT LastWatermark AS lo FROM etl_control WHERE TableName = 'Products'),
hi AS (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS hi FROM products_src),
batch AS (
    SELECT s.* FROM products_src s, lo, hi
    WHERE (lo.lo IS NULL OR s.ModifiedDate > lo.lo) AND s.ModifiedDate <= hi.hi
)
SELECT * FROM batch
