WITH dated AS (
    SELECT s.*, coalesce(c.committed_at, s.landed_at)::DATE AS change_day
    FROM stock_changes s LEFT JOIN commit_log c USING (change_version)
)
SELECT change_version AS SYS_CHANGE_VERSION,
       CASE WHEN change_op = 'D' THEN 'D'
            WHEN first_value(change_op) OVER (key_day ORDER BY change_version, change_seq) = 'I' THEN 'I'
            ELSE 'U' END AS SYS_CHANGE_OPERATION,
       depot_code, sku_id,
       CASE WHEN change_op <> 'D' THEN owner_id END AS owner_id,
       CASE WHEN change_op <> 'D' THEN on_hand END AS on_hand,
       CASE WHEN change_op <> 'D' THEN unit_cost END AS unit_cost,
       CASE WHEN change_op <> 'D' THEN is_blocked END AS is_blocked,
       change_day
FROM dated
WINDOW key_day AS (PARTITION BY change_day, depot_code, sku_id)
QUALIFY row_number() OVER (key_day ORDER BY change_version DESC, change_seq DESC) = 1
