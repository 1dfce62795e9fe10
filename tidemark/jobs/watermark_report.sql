-- Each extract's newest stamp as yyyy-MM-dd HH:mm:ss.SSS text, NULL when empty.
SELECT 'Customers' AS TableName, strftime(max(ModifiedDate), '%Y-%m-%d %H:%M:%S.%g') AS LastWatermark FROM customers_src
UNION ALL SELECT 'Products', strftime(max(ModifiedDate), '%Y-%m-%d %H:%M:%S.%g') FROM products_src
UNION ALL SELECT 'Orders', strftime(max(ModifiedDate), '%Y-%m-%d %H:%M:%S.%g') FROM orders_src
UNION ALL SELECT 'OrderItems', strftime(max(ModifiedDate), '%Y-%m-%d %H:%M:%S.%g') FROM order_lines_src
