-- The corrections that make each target equal to its source; order lines whose key conflicts are not judged.
WITH lines AS (SELECT DISTINCT * FROM order_lines_src),
conflicting AS (SELECT OrderItemID FROM lines GROUP BY OrderItemID HAVING count(*) > 1),
pairs AS (
    SELECT 'Customers' AS TableName, CustomerID AS key_value, s.CustomerName IS NOT NULL AS here, r.CustomerName IS NOT NULL AS there,
           row(s.CustomerName, s.Email, s.City, s.State, s.ModifiedDate)
           IS DISTINCT FROM row(r.CustomerName, r.Email, r.City, r.State, r.ModifiedDate) AS differs
    FROM customers_src s FULL JOIN customers_replica r USING (CustomerID)
    UNION ALL
    SELECT 'Orders', OrderID, s.CustomerID IS NOT NULL, r.CustomerID IS NOT NULL,
           row(s.CustomerID, s.OrderDate, s.Status, s.TotalAmount, s.ModifiedDate)
           IS DISTINCT FROM row(r.CustomerID, r.OrderDate, r.Status, r.TotalAmount, r.ModifiedDate)
    FROM orders_src s FULL JOIN orders_replica r USING (OrderID)
    UNION ALL
    SELECT 'OrderItems', OrderItemID, s.OrderID IS NOT NULL, r.OrderID IS NOT NULL,
           row(s.OrderID, s.ProductID, s.Quantity, s.UnitPrice, s.ModifiedDate)
           IS DISTINCT FROM row(r.OrderID, r.ProductID, r.Quantity, r.UnitPrice, r.ModifiedDate)
    FROM lines s FULL JOIN order_lines_replica r USING (OrderItemID)
    WHERE OrderItemID NOT IN (SELECT OrderItemID FROM conflicting)
)
SELECT TableName, key_value, CASE WHEN NOT there THEN 'I' WHEN NOT here THEN 'D' ELSE 'U' END AS CDC_Operation
FROM pairs WHERE differs
