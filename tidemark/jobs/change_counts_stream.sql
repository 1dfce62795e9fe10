-- Distinct changes and greatest position per table and operation code over both logs.
WITH c AS (
    SELECT DISTINCT 'Customers' AS TableName, lsn, seq, op FROM customer_changes_log
    UNION ALL
    SELECT DISTINCT 'Orders', lsn, seq, op FROM order_changes_log
)
SELECT TableName, op, count(*) AS change_rows, '0x' || hex(max(lsn)) AS max_lsn FROM c GROUP BY TableName, op
