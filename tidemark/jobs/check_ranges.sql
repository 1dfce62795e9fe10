-- Extract rows breaking a CHECK rule (a NULL result passes), with the offending value.
SELECT DISTINCT 'products_src' AS TableName, ProductID AS key_value, 'price_nonnegative' AS rule,
       CAST(Price AS DECIMAL(14, 2)) AS value FROM products_src WHERE Price < 0
UNION
SELECT DISTINCT 'orders_src', OrderID, 'total_nonnegative', CAST(TotalAmount AS DECIMAL(14, 2)) FROM orders_src WHERE TotalAmount < 0
UNION
SELECT DISTINCT 'order_lines_src', OrderItemID, 'quantity_positive', CAST(Quantity AS DECIMAL(14, 2)) FROM order_lines_src WHERE Quantity <= 0
UNION
SELECT DISTINCT 'order_lines_src', OrderItemID, 'unitprice_nonnegative', CAST(UnitPrice AS DECIMAL(14, 2)) FROM order_lines_src WHERE UnitPrice < 0
