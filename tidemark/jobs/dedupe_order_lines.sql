-- Order lines with exact repeats collapsed, keeping only keys held by one distinct row.
WITH d AS (SELECT DISTINCT * FROM order_lines_src),
single AS (SELECT OrderItemID FROM d WHERE OrderItemID IS NOT NULL GROUP BY OrderItemID HAVING count(*) = 1)
SELECT d.* FROM d JOIN single USING (OrderItemID)
