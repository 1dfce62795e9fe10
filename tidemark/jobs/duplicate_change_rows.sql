-- Changes delivered more than once per log, with the number of copies and whether all agree.
SELECT 'Customers' AS TableName, '0x' || hex(lsn) AS lsn_text, seq, op, count(*) AS copies, count(DISTINCT c) = 1 AS identical
FROM customer_changes_log c GROUP BY lsn, seq, op HAVING count(*) > 1
UNION ALL
SELECT 'Orders', '0x' || hex(lsn), seq, op, count(*), count(DISTINCT o) = 1
FROM order_changes_log o GROUP BY lsn, seq, op HAVING count(*) > 1
