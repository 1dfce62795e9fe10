-- Upper bound of each table's next watermark window: newest stamp, or 1900-01-01 when empty.
SELECT 'Customers' AS TableName, coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') AS NewWatermark FROM customers_src
UNION ALL SELECT 'Products', coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') FROM products_src
UNION ALL SELECT 'Orders', coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') FROM orders_src
UNION ALL SELECT 'OrderItems', coalesce(max(ModifiedDate), TIMESTAMP '1900-01-01') FROM order_lines_src
