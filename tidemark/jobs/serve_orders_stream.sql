-- Orders with their customer's details once both logs have streamed in: the latest change of each
-- order and of each customer after their tables' stored positions decides.
WITH positions AS (
    SELECT TableName, from_hex(substr(LastProcessedLSN, 3)) AS lo FROM etl_control
),
order_last AS (
    SELECT OrderID, arg_max({'op': op, 'at': OrderDate, 'status': Status, 'amount': TotalAmount, 'customer': CustomerID}, (lsn, seq, op)) AS c
    FROM order_changes_log
    WHERE op IN (1, 2, 4) AND lsn > (SELECT lo FROM positions WHERE TableName = 'Orders')
    GROUP BY OrderID
),
customer_last AS (
    SELECT CustomerID, arg_max({'op': op, 'name': CustomerName, 'city': City, 'state': State}, (lsn, seq, op)) AS c
    FROM customer_changes_log
    WHERE op IN (1, 2, 4) AND lsn > (SELECT lo FROM positions WHERE TableName = 'Customers')
    GROUP BY CustomerID
),
orders_now AS (
    SELECT OrderID, OrderDate, Status, TotalAmount, CustomerID
    FROM orders_replica WHERE OrderID NOT IN (SELECT OrderID FROM order_last)
    UNION ALL
    SELECT OrderID, c.at, c.status, c.amount, c.customer FROM order_last WHERE c.op <> 1
),
customers_now AS (
    SELECT CustomerID, CustomerName, City, State
    FROM customers_replica WHERE CustomerID NOT IN (SELECT CustomerID FROM customer_last)
    UNION ALL
    SELECT CustomerID, c.name, c.city, c.state FROM customer_last WHERE c.op <> 1
)
SELECT o.OrderID, o.OrderDate, o.Status, o.TotalAmount, o.CustomerID, k.CustomerName, k.City, k.State
FROM orders_now o LEFT JOIN customers_now k USING (CustomerID)
