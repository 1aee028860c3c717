WITH last_change AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
)
SELECT c.change_version AS SYS_CHANGE_VERSION,
       CASE WHEN a.account_id IS NULL THEN 'D' WHEN r.account_id IS NULL THEN 'I' ELSE 'U' END
           AS SYS_CHANGE_OPERATION,
       c.account_id, a.holder_name, a.balance
FROM last_change c
LEFT JOIN account_replica r ON r.account_id = c.account_id AND r.tier = 'gold'
LEFT JOIN accounts a ON a.account_id = c.account_id AND a.tier = 'gold' AND c.change_op <> 'D'
WHERE r.account_id IS NOT NULL OR a.account_id IS NOT NULL
