-- What a watermark run does to each table: a batch with a NULL or repeated key fails, others are upserted.
WITH source_rows AS (
    SELECT 'Customers' AS TableName, CustomerID AS id, ModifiedDate FROM customers_src
    UNION ALL SELECT 'Products', ProductID, ModifiedDate FROM products_src
    UNION ALL SELECT 'Orders', OrderID, ModifiedDate FROM orders_src
    UNION ALL SELECT 'OrderItems', OrderItemID, ModifiedDate FROM order_lines_src
),
held AS (
    SELECT 'Customers' AS TableName, CustomerID AS id FROM customers_replica
    UNION ALL SELECT 'Orders', OrderID FROM orders_replica
    UNION ALL SELECT 'OrderItems', OrderItemID FROM order_lines_replica
),
batch_keys AS (
    SELECT s.TableName, s.id, count(*) AS n
    FROM source_rows s JOIN etl_control c ON s.TableName = c.TableName
    WHERE c.LastWatermark IS NULL OR s.ModifiedDate > c.LastWatermark
    GROUP BY s.TableName, s.id
),
batches AS (
    SELECT k.TableName, sum(k.n) AS staged, bool_or(k.n > 1 OR k.id IS NULL) AS failed,
           count(*) FILTER (h.id IS NULL) AS inserted, count(*) FILTER (h.id IS NOT NULL) AS updated
    FROM batch_keys k LEFT JOIN (SELECT DISTINCT * FROM held) h ON k.TableName = h.TableName AND k.id = h.id
    GROUP BY k.TableName
),
before AS (SELECT TableName, count(*) AS n FROM held GROUP BY TableName),
newest AS (SELECT TableName, max(ModifiedDate) AS stamp FROM source_rows GROUP BY TableName)
SELECT c.TableName, CASE WHEN b.failed THEN 'failed' ELSE 'applied' END AS outcome,
       coalesce(b.staged, 0)::BIGINT AS staged_rows,
       CASE WHEN b.failed THEN 0 ELSE coalesce(b.inserted, 0) END AS inserted_rows,
       CASE WHEN b.failed THEN 0 ELSE coalesce(b.updated, 0) END AS updated_rows,
       coalesce(t.n, 0) + CASE WHEN b.failed THEN 0 ELSE coalesce(b.inserted, 0) END AS target_rows,
       CASE WHEN b.failed THEN c.LastWatermark ELSE w.stamp END AS new_watermark
FROM etl_control c LEFT JOIN batches b ON c.TableName = b.TableName
LEFT JOIN before t ON c.TableName = t.TableName LEFT JOIN newest w ON c.TableName = w.TableName
