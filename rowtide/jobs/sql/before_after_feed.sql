WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY depot_code, sku_id ORDER BY change_version, change_seq) AS step
    FROM (SELECT DISTINCT * FROM stock_changes)
)
SELECT c.change_seq, c.change_version, c.change_op, c.depot_code, c.sku_id, p.step IS NOT NULL AS has_before,
       p.owner_id AS old_owner_id,
       p.on_hand AS old_on_hand,
       p.unit_cost AS old_unit_cost,
       p.is_blocked AS old_is_blocked,
       CASE WHEN c.change_op <> 'D' THEN c.owner_id END AS new_owner_id,
       CASE WHEN c.change_op <> 'D' THEN c.on_hand END AS new_on_hand,
       CASE WHEN c.change_op <> 'D' THEN c.unit_cost END AS new_unit_cost,
       CASE WHEN c.change_op <> 'D' THEN c.is_blocked END AS new_is_blocked
FROM changes c
LEFT JOIN changes p
       ON p.depot_code = c.depot_code AND p.sku_id = c.sku_id AND p.step = c.step - 1 AND p.change_op <> 'D'
