-- Each OrderID of orders_src or orders_replica labelled equal, different, missing or extra.
SELECT coalesce(s.OrderID, t.OrderID) AS OrderID,
       CASE WHEN s.OrderID IS NULL THEN 'extra'
            WHEN t.OrderID IS NULL THEN 'missing'
            WHEN s.CustomerID IS NOT DISTINCT FROM t.CustomerID AND s.OrderDate IS NOT DISTINCT FROM t.OrderDate
             AND s.Status IS NOT DISTINCT FROM t.Status AND s.TotalAmount IS NOT DISTINCT FROM t.TotalAmount
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM orders_src s FULL OUTER JOIN orders_replica t ON s.OrderID = t.OrderID
