-- What order lines were charged against the product's list price when the order was placed.
WITH conflicting AS (
    SELECT OrderItemID FROM (SELECT DISTINCT * FROM order_lines_src) GROUP BY OrderItemID
    HAVING count(*) > 1 OR OrderItemID IS NULL
),
lines AS (
    SELECT DISTINCT l.* FROM order_lines_src l
    WHERE NOT EXISTS (SELECT 1 FROM conflicting c WHERE c.OrderItemID IS NOT DISTINCT FROM l.OrderItemID)
),
changes AS (SELECT DISTINCT ON (ProductID, lsn, seq, op) * FROM products_changes_log),
events AS (
    SELECT *, lead(commit_ts) OVER (PARTITION BY ProductID ORDER BY lsn, seq, op) AS valid_to
    FROM changes WHERE op IN (1, 2, 4)
),
begins AS (SELECT min(commit_ts) AS started FROM products_changes_log),
versions AS (
    SELECT ProductID, 0 AS part, lsn, seq, op, (SELECT started FROM begins) AS valid_from,
           (SELECT arg_min(e.commit_ts, (e.lsn, e.seq, e.op)) FROM events e WHERE e.ProductID = c.ProductID) AS valid_to, Price
    FROM (SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY ProductID ORDER BY lsn, seq, op) = 1) c
    WHERE op IN (1, 3)
    UNION ALL
    SELECT ProductID, 1, lsn, seq, op, commit_ts, valid_to, Price FROM events WHERE op IN (2, 4)
    UNION ALL
    SELECT ProductID, 0, NULL, NULL, NULL, (SELECT started FROM begins), NULL, Price
    FROM products_src WHERE ProductID NOT IN (SELECT ProductID FROM changes)
),
dated AS (SELECT l.*, o.OrderDate FROM lines l LEFT JOIN orders_src o USING (OrderID)),
priced AS (
    SELECT d.OrderItemID, d.ProductID, d.Quantity,
           d.UnitPrice - arg_max(v.Price, (v.part, v.lsn, v.seq, v.op)) FILTER (v.ProductID IS NOT NULL) AS over
    FROM dated d LEFT JOIN versions v
      ON v.ProductID = d.ProductID AND d.OrderDate >= v.valid_from AND (v.valid_to IS NULL OR d.OrderDate < v.valid_to)
    GROUP BY d.OrderItemID, d.ProductID, d.Quantity, d.UnitPrice
)
SELECT ProductID, count(*) AS lines, count(*) FILTER (over = 0) AS at_list, count(*) FILTER (over < 0) AS below_list,
       count(*) FILTER (over > 0) AS above_list, count(*) FILTER (over IS NULL) AS unpriced,
       coalesce(sum(Quantity * over), 0)::DECIMAL(38, 2) AS difference
FROM priced GROUP BY ProductID
