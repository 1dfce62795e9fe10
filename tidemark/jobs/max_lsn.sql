-- The greatest position over both change logs as checkpoint text.
SELECT '0x' || hex(max(lsn)) AS MaxLSN
FROM (SELECT lsn FROM customer_changes_log UNION ALL SELECT lsn FROM order_changes_log)
