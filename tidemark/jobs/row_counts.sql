-- Row count of every extract, replica and change log, repeated rows included.
SELECT 'customers_src' AS TableName, count(*) AS RowCount FROM customers_src
UNION ALL SELECT 'products_src', count(*) FROM products_src
UNION ALL SELECT 'orders_src', count(*) FROM orders_src
UNION ALL SELECT 'order_lines_src', count(*) FROM order_lines_src
UNION ALL SELECT 'customers_replica', count(*) FROM customers_replica
UNION ALL SELECT 'orders_replica', count(*) FROM orders_replica
UNION ALL SELECT 'customer_changes_log', count(*) FROM customer_changes_log
UNION ALL SELECT 'order_changes_log', count(*) FROM order_changes_log
