-- Replica rows that differ from what the change logs say stood at the stored position.
WITH positions AS (SELECT TableName, from_hex(substr(LastProcessedLSN, 3)) AS lsn FROM etl_control),
customer_states AS (
    SELECT CustomerID, l.lsn > p.lsn AS later, op, row(CustomerName, Email, City, State, ModifiedDate) AS image, (l.lsn, seq, op) AS place
    FROM customer_changes_log l, positions p WHERE p.TableName = 'Customers'
),
customers_told AS (
    SELECT CustomerID, arg_max((op, image), place) FILTER (NOT later AND op IN (1, 2, 4)) AS last_one,
           arg_min((op, image), place) FILTER (later) AS next_one, bool_or(later) AS pending
    FROM customer_states GROUP BY CustomerID
),
order_states AS (
    SELECT OrderID, l.lsn > p.lsn AS later, op, row(CustomerID, OrderDate, Status, TotalAmount, ModifiedDate) AS image, (l.lsn, seq, op) AS place
    FROM order_changes_log l, positions p WHERE p.TableName = 'Orders'
),
orders_told AS (
    SELECT OrderID, arg_max((op, image), place) FILTER (NOT later AND op IN (1, 2, 4)) AS last_one,
           arg_min((op, image), place) FILTER (later) AS next_one, bool_or(later) AS pending
    FROM order_states GROUP BY OrderID
),
judged AS (
    SELECT 'Customers' AS TableName, t.CustomerID AS key_value, pending,
           CASE WHEN last_one IS NOT NULL THEN last_one[1] <> 1 ELSE next_one[1] <> 2 END AS held,
           r.CustomerID IS NOT NULL AS present,
           coalesce(last_one, next_one)[2] IS DISTINCT FROM row(CustomerName, Email, City, State, ModifiedDate) AS differs
    FROM customers_told t LEFT JOIN customers_replica r USING (CustomerID)
    UNION ALL
    SELECT 'Orders', t.OrderID, pending,
           CASE WHEN last_one IS NOT NULL THEN last_one[1] <> 1 ELSE next_one[1] <> 2 END,
           r.OrderID IS NOT NULL,
           coalesce(last_one, next_one)[2] IS DISTINCT FROM row(CustomerID, OrderDate, Status, TotalAmount, ModifiedDate)
    FROM orders_told t LEFT JOIN orders_replica r USING (OrderID)
)
SELECT TableName, key_value,
       CASE WHEN NOT held THEN 'unexpected' WHEN NOT present THEN 'missing' ELSE 'stale' END AS fault, pending
FROM judged WHERE (NOT held AND present) OR (held AND (NOT present OR differs))
