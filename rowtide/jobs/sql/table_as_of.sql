WITH last_change AS (
    SELECT * FROM stock_changes
    WHERE change_version <= 75000000
    QUALIFY row_number() OVER (PARTITION BY depot_code, sku_id ORDER BY change_version DESC, change_seq DESC) = 1
)
SELECT depot_code, sku_id, owner_id, on_hand, unit_cost, is_blocked, 'log' AS origin, change_version AS row_version
FROM last_change WHERE change_op <> 'D'
UNION ALL
SELECT depot_code, sku_id, NULL, NULL, NULL, NULL, 'unknown', NULL
FROM stock_changes
GROUP BY depot_code, sku_id
HAVING min(change_version) > 75000000 AND first(change_op ORDER BY change_version, change_seq) <> 'I'
UNION ALL
SELECT depot_code, sku_id, owner_id, on_hand, unit_cost, is_blocked, 'table', NULL
FROM stock_levels ANTI JOIN stock_changes USING (depot_code, sku_id)
