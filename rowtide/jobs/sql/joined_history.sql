WITH stock AS (
  FROM stock_changes QUALIFY row_number() OVER (PARTITION BY depot_code, sku_id, change_version ORDER BY change_seq DESC) = 1
), owners AS (
  FROM account_changes QUALIFY row_number() OVER (PARTITION BY account_id, change_version ORDER BY change_seq DESC) = 1
), moments AS (
  SELECT depot_code, sku_id, change_version AS version FROM stock
  UNION
  SELECT depot_code, sku_id, change_version
  FROM (SELECT DISTINCT depot_code, sku_id, owner_id FROM stock) JOIN owners ON account_id = owner_id
), states AS (
  SELECT m.*, CASE WHEN s.change_op <> 'D' THEN {
           'owner_id': s.owner_id, 'on_hand': s.on_hand,
           'owner_state': CASE WHEN o.change_op IS NULL THEN 'unknown' WHEN o.change_op = 'D' THEN 'deleted' ELSE 'live' END,
           'owner_tier': CASE WHEN o.change_op <> 'D' THEN o.tier END
         } END AS state
  FROM moments m
  ASOF JOIN stock s ON m.depot_code = s.depot_code AND m.sku_id = s.sku_id AND m.version >= s.change_version
  ASOF LEFT JOIN owners o ON s.owner_id = o.account_id AND m.version >= o.change_version
), turns AS (
  FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY depot_code, sku_id ORDER BY version)
)
SELECT depot_code, sku_id, version AS valid_from_version,
       lead(version) OVER (PARTITION BY depot_code, sku_id ORDER BY version) AS valid_to_version, state.*
FROM turns
QUALIFY state IS NOT NULL
