-- orders_src without cancelled orders placed before 2020; a NULL condition keeps the row.
SELECT * FROM orders_src
WHERE NOT coalesce(Status = 'Cancelled' AND OrderDate < TIMESTAMP '2020-01-01 00:00:00', false)
