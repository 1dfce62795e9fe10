-- Newest stamps of source and replica, their gap in seconds, the stored watermark and the
-- distinct changes (before-images excluded) beyond the stored position, per table.
WITH c AS (SELECT * FROM etl_control),
pend_c AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT lsn, seq, op FROM customer_changes_log
        WHERE op <> 3 AND lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM c WHERE TableName = 'Customers'))
),
pend_o AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT lsn, seq, op FROM order_changes_log
        WHERE op <> 3 AND lsn > (SELECT from_hex(substr(LastProcessedLSN, 3)) FROM c WHERE TableName = 'Orders'))
),
t AS (
    SELECT 'Customers' AS TableName, (SELECT max(ModifiedDate) FROM customers_src) AS src_max,
           (SELECT max(ModifiedDate) FROM customers_replica) AS rep_max,
           (SELECT LastWatermark FROM c WHERE TableName = 'Customers') AS watermark, (SELECT n FROM pend_c) AS pending
    UNION ALL
    SELECT 'Orders', (SELECT max(ModifiedDate) FROM orders_src), (SELECT max(ModifiedDate) FROM orders_replica),
           (SELECT LastWatermark FROM c WHERE TableName = 'Orders'), (SELECT n FROM pend_o)
)
SELECT TableName, src_max, rep_max,
       CAST(epoch_us(src_max) - epoch_us(rep_max) AS DOUBLE) / 1000000.0 AS lag_seconds,
       watermark, pending
FROM t
