-- First and last position, distinct change count and oldest commit of each change log.
SELECT 'Customers' AS capture_instance, '0x' || hex(min(lsn)) AS MinLSN, '0x' || hex(max(lsn)) AS MaxLSN,
       (SELECT count(*) FROM (SELECT DISTINCT lsn, seq, op FROM customer_changes_log)) AS change_rows,
       min(commit_ts) AS first_commit
FROM customer_changes_log
UNION ALL
SELECT 'Orders', '0x' || hex(min(lsn)), '0x' || hex(max(lsn)),
       (SELECT count(*) FROM (SELECT DISTINCT lsn, seq, op FROM order_changes_log)),
       min(commit_ts)
FROM order_changes_log
