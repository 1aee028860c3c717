WITH net AS (
    SELECT max(change_version) AS SYS_CHANGE_VERSION,
           CASE WHEN last(change_op ORDER BY change_version, change_seq) = 'D' THEN 'D'
                WHEN first(change_op ORDER BY change_version DESC, change_seq) = 'I' THEN 'I'
                ELSE 'U' END AS SYS_CHANGE_OPERATION,
           account_id
    FROM account_changes
    WHERE change_version > 0
    GROUP BY account_id
)
SELECT n.*, t.holder_name, t.tier, t.parent_id, t.balance, t.opened_on, t.remarks
FROM net n
LEFT JOIN accounts t ON t.account_id = n.account_id AND n.SYS_CHANGE_OPERATION <> 'D'
