-- Change rows turning orders_replica (before) into orders_src (after): 2 for new keys,
-- 1 for vanished keys, 3 and 4 for keys whose other columns differ (NULL equals NULL).
WITH b AS (SELECT * FROM orders_replica), a AS (SELECT * FROM orders_src)
SELECT 2 AS op, a.* FROM a WHERE a.OrderID NOT IN (SELECT OrderID FROM b)
UNION ALL
SELECT 1 AS op, b.* FROM b WHERE b.OrderID NOT IN (SELECT OrderID FROM a)
UNION ALL
SELECT 3 AS op, b.* FROM b JOIN a USING (OrderID)
WHERE b.CustomerID IS DISTINCT FROM a.CustomerID OR b.OrderDate IS DISTINCT FROM a.OrderDate
   OR b.Status IS DISTINCT FROM a.Status OR b.TotalAmount IS DISTINCT FROM a.TotalAmount
   OR b.ModifiedDate IS DISTINCT FROM a.ModifiedDate
UNION ALL
SELECT 4 AS op, a.* FROM b JOIN a USING (OrderID)
WHERE b.CustomerID IS DISTINCT FROM a.CustomerID OR b.OrderDate IS DISTINCT FROM a.OrderDate
   OR b.Status IS DISTINCT FROM a.Status OR b.TotalAmount IS DISTINCT FROM a.TotalAmount
   OR b.ModifiedDate IS DISTINCT FROM a.ModifiedDate
