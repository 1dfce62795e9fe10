-- Child rows whose parent key is missing, per declared foreign key; NULL children pass.
SELECT DISTINCT 'fk_orders_customer' AS constraint_name, OrderID AS child_key, CustomerID AS parent_key
FROM orders_src WHERE CustomerID IS NOT NULL AND CustomerID NOT IN (SELECT CustomerID FROM customers_src WHERE CustomerID IS NOT NULL)
UNION
SELECT DISTINCT 'fk_lines_order', OrderItemID, OrderID
FROM order_lines_src WHERE OrderID IS NOT NULL AND OrderID NOT IN (SELECT OrderID FROM orders_src WHERE OrderID IS NOT NULL)
UNION
SELECT DISTINCT 'fk_lines_product', OrderItemID, ProductID
FROM order_lines_src WHERE ProductID IS NOT NULL AND ProductID NOT IN (SELECT ProductID FROM products_src WHERE ProductID IS NOT NULL)
