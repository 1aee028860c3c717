WITH last_change AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
)
SELECT r.account_id,
       CASE WHEN a.account_id IS NULL THEN 'edit_delete' ELSE 'edit_update' END AS conflict_kind,
       c.change_version AS SYS_CHANGE_VERSION, r.row_version, r.edited_at
FROM account_replica r
JOIN last_change c ON c.account_id = r.account_id AND c.change_version > coalesce(r.row_version, 0)
LEFT JOIN accounts a ON a.account_id = r.account_id AND c.change_op <> 'D'
WHERE r.edited_at IS NOT NULL
  AND (a.account_id IS NULL
       OR (a.holder_name IS DISTINCT FROM r.holder_name OR a.tier IS DISTINCT FROM r.tier
           OR a.parent_id IS DISTINCT FROM r.parent_id OR a.balance IS DISTINCT FROM r.balance
           OR a.opened_on IS DISTINCT FROM r.opened_on OR a.remarks IS DISTINCT FROM r.remarks))
