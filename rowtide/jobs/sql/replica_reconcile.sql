WITH compared AS (
    SELECT account_id, r.row_version,
           CASE WHEN r.account_id IS NULL THEN 'missing' WHEN a.account_id IS NULL THEN 'extra'
                ELSE 'different' END AS finding,
           [CASE WHEN a.holder_name IS DISTINCT FROM r.holder_name THEN 'holder_name' END,
            CASE WHEN a.tier IS DISTINCT FROM r.tier THEN 'tier' END,
            CASE WHEN a.parent_id IS DISTINCT FROM r.parent_id THEN 'parent_id' END,
            CASE WHEN a.balance IS DISTINCT FROM r.balance THEN 'balance' END,
            CASE WHEN a.opened_on IS DISTINCT FROM r.opened_on THEN 'opened_on' END,
            CASE WHEN a.remarks IS DISTINCT FROM r.remarks THEN 'remarks' END] AS marks
    FROM accounts a FULL JOIN account_replica r USING (account_id)
)
SELECT account_id, finding,
       [name FOR name IN marks IF name IS NOT NULL AND finding = 'different'] AS differing_columns,
       EXISTS (FROM account_changes c
               WHERE c.account_id = compared.account_id
                 AND c.change_version > greatest(60000000, compared.row_version)) AS is_pending
FROM compared
WHERE finding <> 'different' OR list_count(marks) > 0
