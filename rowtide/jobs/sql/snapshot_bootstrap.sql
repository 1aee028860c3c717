WITH net AS (
    SELECT max(change_version) AS SYS_CHANGE_VERSION,
           CASE WHEN last(change_op ORDER BY change_version, change_seq) = 'D' THEN 'D'
                WHEN first(change_op ORDER BY change_version DESC, change_seq) = 'I' THEN 'I'
                ELSE 'U' END AS SYS_CHANGE_OPERATION,
           depot_code, sku_id
    FROM stock_changes
    WHERE change_version > 90000000
    GROUP BY depot_code, sku_id
)
SELECT n.*, t.owner_id, t.on_hand, t.unit_cost, t.is_blocked, 'feed' AS phase
FROM net n
LEFT JOIN stock_levels t ON t.depot_code = n.depot_code AND t.sku_id = n.sku_id AND n.SYS_CHANGE_OPERATION <> 'D'
UNION ALL
SELECT 90000000, 'I', depot_code, sku_id, owner_id, on_hand, unit_cost, is_blocked, 'snapshot'
FROM stock_levels
