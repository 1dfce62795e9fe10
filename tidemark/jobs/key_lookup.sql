-- Source details of the customers whose orders have changes after the stored Orders position.
SELECT CustomerID, CustomerName, Email, City FROM customers_src
WHERE CustomerID IN (
    SELECT CustomerID FROM order_changes_log
    WHERE lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM etl_control WHERE TableName = 'Orders'))
