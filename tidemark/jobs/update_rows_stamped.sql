-- Customers of State 'Kessel' moved to City 'Harrowmere' and stamped 2024-07-01; others unchanged.
SELECT CustomerID, CustomerName, Email,
       CASE WHEN State = 'Kessel' THEN 'Harrowmere' ELSE City END AS City,
       State,
       CASE WHEN State = 'Kessel' THEN TIMESTAMP '2024-07-01 00:00:00' ELSE ModifiedDate END AS ModifiedDate
FROM customers_src
