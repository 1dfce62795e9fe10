-- Rows of the loaded targets whose parent is missing there, and whether the source holds parent and child.
WITH log_end AS (
    SELECT max(lsn) AS hi FROM (SELECT lsn FROM order_changes_log UNION ALL SELECT lsn FROM customer_changes_log)
),
net_customers AS (
    SELECT CustomerID, arg_min(op, (lsn, seq, op)) AS first_op, arg_max(op, (lsn, seq, op)) AS last_op
    FROM customer_changes_log, log_end
    WHERE op IN (1, 2, 4) AND lsn <= hi
      AND lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Customers')
    GROUP BY CustomerID
),
customers AS (
    SELECT CustomerID FROM customers_replica
    WHERE CustomerID NOT IN (SELECT CustomerID FROM net_customers WHERE first_op <> 2 AND last_op = 1)
    UNION
    SELECT CustomerID FROM net_customers WHERE first_op = 2 AND last_op <> 1
),
net_orders AS (
    SELECT OrderID, arg_min(op, (lsn, seq, op)) AS first_op, arg_max(op, (lsn, seq, op)) AS last_op,
           arg_max(CustomerID, (lsn, seq, op)) AS CustomerID
    FROM order_changes_log, log_end
    WHERE op IN (1, 2, 4) AND lsn <= hi
      AND lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders')
    GROUP BY OrderID
),
orders_now AS (
    SELECT r.OrderID, CASE WHEN n.first_op <> 2 THEN n.CustomerID ELSE r.CustomerID END AS CustomerID
    FROM orders_replica r LEFT JOIN net_orders n USING (OrderID)
    WHERE n.OrderID IS NULL OR n.first_op = 2 OR n.last_op <> 1
    UNION ALL
    SELECT OrderID, CustomerID FROM net_orders
    WHERE first_op = 2 AND last_op <> 1 AND OrderID NOT IN (SELECT OrderID FROM orders_replica)
)
SELECT 'fk_orders_customer' AS constraint_name, OrderID AS child_key, CustomerID AS parent_key,
       CustomerID IN (SELECT CustomerID FROM customers_src) AS parent_in_source,
       OrderID IN (SELECT OrderID FROM orders_src) AS child_in_source
FROM orders_now WHERE CustomerID NOT IN (SELECT CustomerID FROM customers)
UNION ALL
SELECT 'fk_lines_order', OrderItemID, OrderID,
       OrderID IN (SELECT OrderID FROM orders_src), OrderItemID IN (SELECT OrderItemID FROM order_lines_src)
FROM order_lines_replica WHERE OrderID NOT IN (SELECT OrderID FROM orders_now)
