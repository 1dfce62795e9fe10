-- Keys per label between each extract and its replica, labels with no key included.
WITH o AS (
SELECT coalesce(s.OrderID, t.OrderID) AS OrderID,
       CASE WHEN s.OrderID IS NULL THEN 'extra'
            WHEN t.OrderID IS NULL THEN 'missing'
            WHEN s.CustomerID IS NOT DISTINCT FROM t.CustomerID AND s.OrderDate IS NOT DISTINCT FROM t.OrderDate
             AND s.Status IS NOT DISTINCT FROM t.Status AND s.TotalAmount IS NOT DISTINCT FROM t.TotalAmount
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM orders_src s FULL OUTER JOIN orders_replica t ON s.OrderID = t.OrderID
),
c AS (
SELECT coalesce(s.CustomerID, t.CustomerID) AS CustomerID,
       CASE WHEN s.CustomerID IS NULL THEN 'extra'
            WHEN t.CustomerID IS NULL THEN 'missing'
            WHEN s.CustomerName IS NOT DISTINCT FROM t.CustomerName AND s.Email IS NOT DISTINCT FROM t.Email
             AND s.City IS NOT DISTINCT FROM t.City AND s.State IS NOT DISTINCT FROM t.State
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM customers_src s FULL OUTER JOIN customers_replica t ON s.CustomerID = t.CustomerID
)
SELECT 'Customers' AS TableName, l.label, (SELECT count(*) FROM c WHERE c.label = l.label) AS keys FROM (VALUES ('equal'), ('different'), ('missing'), ('extra')) AS l(label)
UNION ALL
SELECT 'Orders', l.label, (SELECT count(*) FROM o WHERE o.label = l.label) FROM (VALUES ('equal'), ('different'), ('missing'), ('extra')) AS l(label)
