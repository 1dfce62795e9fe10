-- Per table: rows read from its extract, rows written (all of them, or none when a key is
-- NULL or repeated) and the status.
WITH t AS (
    SELECT 'Customers' AS TableName, count(*) AS RowsRead, count(*) = count(DISTINCT CustomerID) AND count(CustomerID) = count(*) AS ok FROM customers_src
    UNION ALL SELECT 'Products', count(*), count(*) = count(DISTINCT ProductID) AND count(ProductID) = count(*) FROM products_src
    UNION ALL SELECT 'Orders', count(*), count(*) = count(DISTINCT OrderID) AND count(OrderID) = count(*) FROM orders_src
    UNION ALL SELECT 'OrderItems', count(*), count(*) = count(DISTINCT OrderItemID) AND count(OrderItemID) = count(*) FROM order_lines_src
)
SELECT TableName, RowsRead, CASE WHEN ok THEN RowsRead ELSE 0 END AS RowsWritten,
       CASE WHEN ok THEN 'SUCCESS' ELSE 'FAILED' END AS Status
FROM t
