-- Key values that are NULL or held by two or more rows, per extract, with distinct-row counts.
SELECT 'customers_src' AS TableName, CustomerID AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
FROM customers_src t GROUP BY CustomerID HAVING count(*) > 1 OR CustomerID IS NULL
UNION ALL
SELECT 'products_src', ProductID, count(*), count(DISTINCT t)
FROM products_src t GROUP BY ProductID HAVING count(*) > 1 OR ProductID IS NULL
UNION ALL
SELECT 'orders_src', OrderID, count(*), count(DISTINCT t)
FROM orders_src t GROUP BY OrderID HAVING count(*) > 1 OR OrderID IS NULL
UNION ALL
SELECT 'order_lines_src', OrderItemID, count(*), count(DISTINCT t)
FROM order_lines_src t GROUP BY OrderItemID HAVING count(*) > 1 OR OrderItemID IS NULL
