WITH last_change AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), compared AS (
    SELECT c.account_id, c.change_version AS SYS_CHANGE_VERSION,
           CASE WHEN c.change_op <> 'D' AND a.account_id IS NULL THEN 'gone'
                WHEN c.change_op = 'D' AND a.account_id IS NOT NULL THEN 'back'
                WHEN c.change_op <> 'D'
                     AND (a.holder_name IS DISTINCT FROM c.holder_name OR a.tier IS DISTINCT FROM c.tier
                          OR a.parent_id IS DISTINCT FROM c.parent_id OR a.balance IS DISTINCT FROM c.balance
                          OR a.opened_on IS DISTINCT FROM c.opened_on OR a.remarks IS DISTINCT FROM c.remarks)
                THEN 'newer' END AS finding
    FROM last_change c LEFT JOIN accounts a ON a.account_id = c.account_id
)
SELECT * FROM compared WHERE finding IS NOT NULL
