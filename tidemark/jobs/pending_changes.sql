-- Per checkpoint row: whether the logs moved past its position and how many distinct changes wait.
WITH h AS (SELECT max(lsn) AS hi FROM (SELECT lsn FROM customer_changes_log UNION ALL SELECT lsn FROM order_changes_log)),
logs AS (
    SELECT DISTINCT 'Customers' AS TableName, lsn, seq, op FROM customer_changes_log
    UNION ALL
    SELECT DISTINCT 'Orders', lsn, seq, op FROM order_changes_log
)
SELECT e.TableName, e.LastProcessedLSN, '0x' || hex(h.hi) AS MaxLSN,
       CASE WHEN e.LastProcessedLSN IS NULL THEN NULL ELSE from_hex(substr(e.LastProcessedLSN, 3)) <> h.hi END AS has_changes,
       (SELECT count(*) FROM logs l
        WHERE l.TableName = e.TableName AND e.LastProcessedLSN IS NOT NULL
          AND l.lsn > from_hex(substr(e.LastProcessedLSN, 3))) AS pending_rows
FROM etl_control e, h
