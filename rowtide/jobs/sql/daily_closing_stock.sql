WITH days AS (
  SELECT closing_day, max(version) OVER (ORDER BY closing_day) AS closing_version
  FROM (SELECT committed_at::DATE AS closing_day, max(change_version) AS version FROM commit_log GROUP BY 1)
), runs AS (
  SELECT depot_code, sku_id, list(c ORDER BY change_version, change_seq) AS run FROM stock_changes c GROUP BY ALL
), standing AS (
  SELECT *, list_filter(run, lambda c: c.change_version <= closing_version)[-1] AS last
  FROM (runs FULL JOIN stock_levels USING (depot_code, sku_id)), days
), judged AS (
  SELECT closing_day, depot_code, closing_version,
         run IS NULL OR last.change_op <> 'D' AS is_known,
         last IS NULL AND run[1].change_op <> 'I' AS is_unknown,
         if(run IS NULL, on_hand, last.on_hand) AS held, if(run IS NULL, unit_cost, last.unit_cost) AS cost
  FROM standing
)
SELECT closing_day, depot_code, closing_version,
       count(*) FILTER (is_known) AS known_skus, count(*) FILTER (is_unknown) AS unknown_skus,
       coalesce(sum(held) FILTER (is_known), 0)::BIGINT AS units,
       coalesce(sum(held * cost::DECIMAL(25, 4)) FILTER (is_known), 0)::DECIMAL(38, 4) AS stock_value
FROM judged
GROUP BY ALL
