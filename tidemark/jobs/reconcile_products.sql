-- Products after their watermark load, compared with the extract: rows stamped after the stored watermark arrived.
WITH loaded AS (
    SELECT p.* FROM products_src p, etl_control c
    WHERE c.TableName = 'Products' AND (c.LastWatermark IS NULL OR p.ModifiedDate > c.LastWatermark)
)
SELECT s.ProductID, CASE WHEN t.ProductID IS NULL THEN 'missing' ELSE 'equal' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM products_src s LEFT JOIN loaded t ON s.ProductID = t.ProductID
