-- Replica keys absent from the source, and whether the table's log holds a delete for them.
SELECT 'Customers' AS TableName, r.CustomerID AS key_value, r.ModifiedDate,
       r.CustomerID IN (SELECT CustomerID FROM customer_changes_log WHERE op = 1) AS deleted_in_log
FROM customers_replica r WHERE r.CustomerID NOT IN (SELECT CustomerID FROM customers_src)
UNION ALL
SELECT 'Orders', r.OrderID, r.ModifiedDate,
       r.OrderID IN (SELECT OrderID FROM order_changes_log WHERE op = 1)
FROM orders_replica r WHERE r.OrderID NOT IN (SELECT OrderID FROM orders_src)
