-- One row per order and day: how many changes, the first and last operation, and the last image.
WITH changes AS (
    SELECT DISTINCT ON (OrderID, lsn, seq, op) *, commit_ts::DATE AS change_day FROM order_changes_log WHERE op IN (1, 2, 4)
),
ordered AS (
    SELECT *, count(*) OVER day AS changes, first_value(op) OVER (day ORDER BY lsn, seq, op) AS first_op,
           row_number() OVER (day ORDER BY lsn DESC, seq DESC, op DESC) AS from_last
    FROM changes WINDOW day AS (PARTITION BY OrderID, change_day)
)
SELECT OrderID, change_day, changes, first_op, op AS last_op, CustomerID, OrderDate, Status, TotalAmount, ModifiedDate
FROM ordered WHERE from_last = 1
