-- Extract rows breaking a NOT NULL rule or a character-length limit, one row per key and rule.
WITH v AS (
    SELECT 'customers_src' AS TableName, CustomerID AS key_value,
           [CASE WHEN CustomerID IS NULL THEN 'not_null:CustomerID' END,
            CASE WHEN CustomerName IS NULL THEN 'not_null:CustomerName' END,
            CASE WHEN ModifiedDate IS NULL THEN 'not_null:ModifiedDate' END,
            CASE WHEN length(CustomerName) > 100 THEN 'max_length:CustomerName' END,
            CASE WHEN length(Email) > 150 THEN 'max_length:Email' END,
            CASE WHEN length(City) > 100 THEN 'max_length:City' END,
            CASE WHEN length(State) > 100 THEN 'max_length:State' END] AS rules
    FROM customers_src
    UNION ALL
    SELECT 'products_src', ProductID,
           [CASE WHEN ProductID IS NULL THEN 'not_null:ProductID' END,
            CASE WHEN ProductName IS NULL THEN 'not_null:ProductName' END,
            CASE WHEN Price IS NULL THEN 'not_null:Price' END,
            CASE WHEN ModifiedDate IS NULL THEN 'not_null:ModifiedDate' END,
            CASE WHEN length(ProductName) > 150 THEN 'max_length:ProductName' END,
            CASE WHEN length(Category) > 100 THEN 'max_length:Category' END]
    FROM products_src
    UNION ALL
    SELECT 'orders_src', OrderID,
           [CASE WHEN OrderID IS NULL THEN 'not_null:OrderID' END,
            CASE WHEN CustomerID IS NULL THEN 'not_null:CustomerID' END,
            CASE WHEN OrderDate IS NULL THEN 'not_null:OrderDate' END,
            CASE WHEN Status IS NULL THEN 'not_null:Status' END,
            CASE WHEN TotalAmount IS NULL THEN 'not_null:TotalAmount' END,
            CASE WHEN ModifiedDate IS NULL THEN 'not_null:ModifiedDate' END,
            CASE WHEN length(Status) > 30 THEN 'max_length:Status' END]
    FROM orders_src
    UNION ALL
    SELECT 'order_lines_src', OrderItemID,
           [CASE WHEN OrderItemID IS NULL THEN 'not_null:OrderItemID' END,
            CASE WHEN OrderID IS NULL THEN 'not_null:OrderID' END,
            CASE WHEN ProductID IS NULL THEN 'not_null:ProductID' END,
            CASE WHEN Quantity IS NULL THEN 'not_null:Quantity' END,
            CASE WHEN UnitPrice IS NULL THEN 'not_null:UnitPrice' END,
            CASE WHEN ModifiedDate IS NULL THEN 'not_null:ModifiedDate' END]
    FROM order_lines_src
)
SELECT DISTINCT TableName, key_value, rule
FROM (SELECT TableName, key_value, unnest(rules) AS rule FROM v)
WHERE rule IS NOT NULL
