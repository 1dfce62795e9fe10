-- Order lines stamped after the stored OrderItems watermark (NULL: no bound), up to the newest stamp.
SELECT l.* FROM order_lines_src l
WHERE ((SELECT LastWatermark FROM etl_control WHERE TableName = 'OrderItems') IS NULL
       OR l.ModifiedDate > (SELECT LastWatermark FROM etl_control WHERE TableName = 'OrderItems'))
  AND l.ModifiedDate <= (SELECT coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') FROM order_lines_src)
