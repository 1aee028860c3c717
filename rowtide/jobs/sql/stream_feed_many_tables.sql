WITH account_net AS (
    SELECT max(change_version) AS SYS_CHANGE_VERSION,
           CASE WHEN last(change_op ORDER BY change_version, change_seq) = 'D' THEN 'D'
                WHEN first(change_op ORDER BY change_version DESC, change_seq) = 'I' THEN 'I'
                ELSE 'U' END AS SYS_CHANGE_OPERATION,
           account_id
    FROM account_changes
    WHERE change_version > 0
    GROUP BY account_id
), stock_net AS (
    SELECT max(change_version) AS SYS_CHANGE_VERSION,
           CASE WHEN last(change_op ORDER BY change_version, change_seq) = 'D' THEN 'D'
                WHEN first(change_op ORDER BY change_version DESC, change_seq) = 'I' THEN 'I'
                ELSE 'U' END AS SYS_CHANGE_OPERATION,
           depot_code, sku_id
    FROM stock_changes
    WHERE change_version > 0
    GROUP BY depot_code, sku_id
)
SELECT 'accounts' AS dbtable, n.account_id::VARCHAR AS row_key, SYS_CHANGE_VERSION, SYS_CHANGE_OPERATION,
       t.account_id IS NOT NULL AS has_row
FROM account_net n
LEFT JOIN accounts t ON t.account_id = n.account_id AND n.SYS_CHANGE_OPERATION <> 'D'
UNION ALL
SELECT 'stock_levels', n.depot_code || ',' || n.sku_id, SYS_CHANGE_VERSION, SYS_CHANGE_OPERATION,
       t.sku_id IS NOT NULL
FROM stock_net n
LEFT JOIN stock_levels t ON t.depot_code = n.depot_code AND t.sku_id = n.sku_id AND n.SYS_CHANGE_OPERATION <> 'D'
