-- Orders and amounts per customer state after the change-capture loads, and how they differ from before.
WITH log_end AS (
    SELECT max(lsn) AS hi FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)
),
net_customers AS (
    SELECT CustomerID, arg_min(op, (lsn, seq, op)) AS first_op, arg_max((op, State), (lsn, seq, op)) AS last_one
    FROM customer_changes_log, log_end
    WHERE op IN (1, 2, 4) AND lsn <= hi
      AND lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Customers')
    GROUP BY CustomerID
),
customers_now AS (
    SELECT r.CustomerID, CASE WHEN n.first_op <> 2 THEN n.last_one[2] ELSE r.State END AS State
    FROM customers_replica r LEFT JOIN net_customers n USING (CustomerID)
    WHERE n.CustomerID IS NULL OR n.first_op = 2 OR n.last_one[1] <> 1
    UNION ALL
    SELECT CustomerID, last_one[2] FROM net_customers
    WHERE first_op = 2 AND last_one[1] <> 1 AND CustomerID NOT IN (SELECT CustomerID FROM customers_replica)
),
net_orders AS (
    SELECT OrderID, arg_min(op, (lsn, seq, op)) AS first_op, arg_max((op, CustomerID, TotalAmount), (lsn, seq, op)) AS last_one
    FROM order_changes_log, log_end
    WHERE op IN (1, 2, 4) AND lsn <= hi
      AND lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders')
    GROUP BY OrderID
),
orders_now AS (
    SELECT CASE WHEN n.first_op <> 2 THEN n.last_one[2] ELSE r.CustomerID END AS CustomerID,
           CASE WHEN n.first_op <> 2 THEN n.last_one[3] ELSE r.TotalAmount END AS TotalAmount
    FROM orders_replica r LEFT JOIN net_orders n USING (OrderID)
    WHERE n.OrderID IS NULL OR n.first_op = 2 OR n.last_one[1] <> 1
    UNION ALL
    SELECT last_one[2], last_one[3] FROM net_orders
    WHERE first_op = 2 AND last_one[1] <> 1 AND OrderID NOT IN (SELECT OrderID FROM orders_replica)
),
both_sides AS (
    SELECT c.State, 1 AS n, o.TotalAmount AS amount, 0 AS old_n, 0 AS old_amount FROM orders_now o LEFT JOIN customers_now c USING (CustomerID)
    UNION ALL
    SELECT c.State, 0, 0, 1, o.TotalAmount FROM orders_replica o LEFT JOIN customers_replica c USING (CustomerID)
)
SELECT State, sum(n)::BIGINT AS orders, sum(amount)::DECIMAL(24, 2) AS TotalAmount,
       (sum(n) - sum(old_n))::BIGINT AS orders_change, (sum(amount) - sum(old_amount))::DECIMAL(24, 2) AS amount_change
FROM both_sides GROUP BY State
