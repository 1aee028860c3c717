SELECT 'accounts' AS dbtable, date_trunc('hour', landed_at) AS hour_start,
       count(DISTINCT change_seq) FILTER (change_op = 'I') AS inserts,
       count(DISTINCT change_seq) FILTER (change_op = 'U') AS updates,
       count(DISTINCT change_seq) FILTER (change_op = 'D') AS deletes
FROM account_changes
GROUP BY hour_start
UNION ALL
SELECT 'stock_levels' AS dbtable, date_trunc('hour', landed_at) AS hour_start,
       count(DISTINCT change_seq) FILTER (change_op = 'I') AS inserts,
       count(DISTINCT change_seq) FILTER (change_op = 'U') AS updates,
       count(DISTINCT change_seq) FILTER (change_op = 'D') AS deletes
FROM stock_changes
GROUP BY hour_start
