-- A checkpoint table built from the table definitions: each watermark at its extract's newest stamp.
SELECT 'Customers' AS TableName, (SELECT max(ModifiedDate) FROM customers_src) AS LastWatermark,
       CAST(NULL AS VARCHAR) AS LastProcessedLSN, CAST(NULL AS VARCHAR) AS LastRunStatus,
       CAST(NULL AS TIMESTAMP) AS LastRunTime,
       ['CustomerID', 'CustomerName', 'Email', 'City', 'State', 'ModifiedDate'] AS ColumnList
UNION ALL
SELECT 'Products', (SELECT max(ModifiedDate) FROM products_src), NULL, NULL, NULL,
       ['ProductID', 'ProductName', 'Category', 'Price', 'ModifiedDate']
UNION ALL
SELECT 'Orders', (SELECT max(ModifiedDate) FROM orders_src), NULL, NULL, NULL,
       ['OrderID', 'CustomerID', 'OrderDate', 'Status', 'TotalAmount', 'ModifiedDate']
UNION ALL
SELECT 'OrderItems', (SELECT max(ModifiedDate) FROM order_lines_src), NULL, NULL, NULL,
       ['OrderItemID', 'OrderID', 'ProductID', 'Quantity', 'UnitPrice', 'ModifiedDate']
