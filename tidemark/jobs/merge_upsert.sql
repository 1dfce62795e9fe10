-- customers_replica upserted with every customers_src row: extract rows win, other replica rows stay.
SELECT * FROM customers_src
UNION ALL
SELECT r.* FROM customers_replica r WHERE r.CustomerID NOT IN (SELECT CustomerID FROM customers_src)
