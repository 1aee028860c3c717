WITH retention AS (
    SELECT 60000000 < coalesce(max(change_version) - 30000000, 0) AS expired FROM account_changes
)
SELECT CASE WHEN (FROM retention) THEN 'full' ELSE 'incremental' END AS sync_mode,
       CASE WHEN r.account_id IS NULL THEN 'I' WHEN a.account_id IS NULL THEN 'D' ELSE 'U' END AS fix_op,
       account_id, a.holder_name, a.tier, a.parent_id, a.balance, a.opened_on, a.remarks
FROM accounts a FULL JOIN account_replica r USING (account_id)
WHERE ((FROM retention) OR account_id IN (SELECT account_id FROM account_changes WHERE change_version > 60000000))
  AND (a.account_id IS NULL OR r.account_id IS NULL
       OR (a.holder_name IS DISTINCT FROM r.holder_name OR a.tier IS DISTINCT FROM r.tier
           OR a.parent_id IS DISTINCT FROM r.parent_id OR a.balance IS DISTINCT FROM r.balance
           OR a.opened_on IS DISTINCT FROM r.opened_on OR a.remarks IS DISTINCT FROM r.remarks))
