-- NULL or repeated OrderItemID values in the staged batch of order lines stamped in
-- (stored OrderItems watermark, newest stamp], with row and distinct-row counts.
WITH lo AS (SELECT LastWatermark AS lo FROM etl_control WHERE TableName = 'OrderItems'),
hi AS (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS hi FROM order_lines_src),
batch AS (
    SELECT l.* FROM order_lines_src l, lo, hi
    WHERE (lo.lo IS NULL OR l.ModifiedDate > lo.lo) AND l.ModifiedDate <= hi.hi
)
SELECT OrderItemID, count(*) AS row_count, count(DISTINCT b) AS distinct_rows
FROM batch b GROUP BY OrderItemID HAVING count(*) > 1 OR OrderItemID IS NULL
