WITH newest AS (SELECT max(change_version) AS version FROM stock_changes GROUP BY depot_code, sku_id),
ranked AS (SELECT version, rank() OVER (ORDER BY version) - 1 AS rows_before FROM newest WHERE version > 0)
SELECT version AS SYS_CHANGE_VERSION, count(*) AS feed_rows, rows_before, rows_before // 100 AS batch_no
FROM ranked
GROUP BY version, rows_before
