-- Orders that differ between replica and extract, with the operation that brings the replica in step.
SELECT OrderID, CASE WHEN r.CustomerID IS NULL THEN 'I' WHEN s.CustomerID IS NULL THEN 'D' ELSE 'U' END AS CDC_Operation
FROM orders_src s FULL JOIN orders_replica r USING (OrderID)
WHERE row(s.CustomerID, s.OrderDate, s.Status, s.TotalAmount, s.ModifiedDate)
      IS DISTINCT FROM row(r.CustomerID, r.OrderDate, r.Status, r.TotalAmount, r.ModifiedDate)
