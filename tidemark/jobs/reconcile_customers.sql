-- Each CustomerID of customers_src or customers_replica labelled equal, different, missing or extra.
SELECT coalesce(s.CustomerID, t.CustomerID) AS CustomerID,
       CASE WHEN s.CustomerID IS NULL THEN 'extra'
            WHEN t.CustomerID IS NULL THEN 'missing'
            WHEN s.CustomerName IS NOT DISTINCT FROM t.CustomerName AND s.Email IS NOT DISTINCT FROM t.Email
             AND s.City IS NOT DISTINCT FROM t.City AND s.State IS NOT DISTINCT FROM t.State
             AND s.ModifiedDate IS NOT DISTINCT FROM t.ModifiedDate THEN 'equal'
            ELSE 'different' END AS label,
       s.ModifiedDate AS src_modified, t.ModifiedDate AS tgt_modified
FROM customers_src s FULL OUTER JOIN customers_replica t ON s.CustomerID = t.CustomerID
