WITH changed AS (SELECT DISTINCT depot_code, sku_id FROM stock_changes WHERE change_version > 90000000),
joined AS (
    SELECT s.depot_code, s.sku_id, s.owner_id, s.on_hand, a.holder_name, a.tier,
           EXISTS (FROM changed c WHERE c.depot_code = s.depot_code AND c.sku_id = s.sku_id) AS stock_changed,
           EXISTS (FROM account_changes c WHERE c.account_id = s.owner_id AND c.change_version > 90000000)
               AS owner_changed
    FROM stock_levels s LEFT JOIN accounts a ON a.account_id = s.owner_id
)
SELECT 'upsert' AS view_op,
       CASE WHEN NOT owner_changed THEN 'stock' WHEN NOT stock_changed THEN 'owner' ELSE 'both' END AS cause,
       * EXCLUDE (stock_changed, owner_changed)
FROM joined WHERE stock_changed OR owner_changed
UNION ALL
SELECT 'delete', 'stock', depot_code, sku_id, NULL, NULL, NULL, NULL
FROM changed ANTI JOIN stock_levels USING (depot_code, sku_id)
