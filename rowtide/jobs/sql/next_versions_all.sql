WITH newest AS (SELECT max(change_version) AS version FROM stock_changes GROUP BY depot_code, sku_id)
SELECT DISTINCT version AS SYS_CHANGE_VERSION FROM newest WHERE version > 0
