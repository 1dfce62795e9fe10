-- Rows, distinct non-NULL keys, newest stamp and exact money total per table and side.
SELECT 'Customers' AS TableName, 'source' AS side, count(*) AS rows, count(DISTINCT CustomerID) AS keys,
       max(ModifiedDate) AS max_modified, CAST(NULL AS DECIMAL(24, 2)) AS amount FROM customers_src
UNION ALL
SELECT 'Customers', 'replica', count(*), count(DISTINCT CustomerID), max(ModifiedDate), CAST(NULL AS DECIMAL(24, 2)) FROM customers_replica
UNION ALL
SELECT 'Orders', 'source', count(*), count(DISTINCT OrderID), max(ModifiedDate), CAST(sum(TotalAmount) AS DECIMAL(24, 2)) FROM orders_src
UNION ALL
SELECT 'Orders', 'replica', count(*), count(DISTINCT OrderID), max(ModifiedDate), CAST(sum(TotalAmount) AS DECIMAL(24, 2)) FROM orders_replica
