WITH owners AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, change_version ORDER BY change_seq DESC) = 1
)
SELECT s.change_seq, s.change_version, s.depot_code, s.sku_id, s.owner_id,
       CASE WHEN o.change_op IS NULL THEN 'unknown' WHEN o.change_op = 'D' THEN 'deleted' ELSE 'live' END
           AS owner_state,
       o.change_version AS owner_version,
       CASE WHEN o.change_op <> 'D' THEN o.tier END AS owner_tier,
       CASE WHEN o.change_op <> 'D' THEN o.balance END AS owner_balance
FROM (SELECT DISTINCT * FROM stock_changes WHERE change_op <> 'D') s
ASOF LEFT JOIN owners o ON o.account_id = s.owner_id AND o.change_version <= s.change_version
