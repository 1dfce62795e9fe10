-- The OrderItems target after deduplicating order_lines_src (exact repeats collapse, keys
-- with different rows set aside) and upserting the rows stamped in (stored OrderItems
-- watermark, newest stamp] into an empty target.
WITH d AS (SELECT DISTINCT * FROM order_lines_src),
single AS (SELECT OrderItemID FROM d WHERE OrderItemID IS NOT NULL GROUP BY OrderItemID HAVING count(*) = 1),
kept AS (SELECT d.* FROM d JOIN single USING (OrderItemID)),
lo AS (SELECT LastWatermark AS lo FROM etl_control WHERE TableName = 'OrderItems'),
hi AS (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS hi FROM kept)
SELECT k.* FROM kept k, lo, hi
WHERE (lo.lo IS NULL OR k.ModifiedDate > lo.lo) AND k.ModifiedDate <= hi.hi
