WITH earlier AS (
    SELECT * FROM account_changes
    WHERE change_version < 82000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), undone AS (
    SELECT *, first_value(change_op) OVER (PARTITION BY account_id ORDER BY change_seq) AS first_op
    FROM account_changes
    WHERE change_version = 82000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) = 1
), compared AS (
    SELECT u.account_id,
           CASE WHEN e.account_id IS NULL THEN u.first_op <> 'I' ELSE e.change_op <> 'D' END AS was_there,
           u.change_op <> 'D' AS is_there,
           e.account_id IS NOT NULL
               AND (e.holder_name, e.tier, e.parent_id, e.balance, e.opened_on, e.remarks)
               IS NOT DISTINCT FROM (u.holder_name, u.tier, u.parent_id, u.balance, u.opened_on, u.remarks) AS is_same,
           (SELECT max(change_version) FROM account_changes c WHERE c.account_id = u.account_id) AS newest_version
    FROM undone u LEFT JOIN earlier e ON e.account_id = u.account_id
)
SELECT CASE WHEN NOT is_there THEN 'I' WHEN NOT was_there THEN 'D' ELSE 'U' END AS undo_op,
       CASE WHEN newest_version > 82000000 THEN 'superseded'
            WHEN was_there AND change_seq IS NULL THEN 'values_lost'
            ELSE 'ready' END AS status,
       newest_version, account_id, holder_name, tier, parent_id, balance, opened_on, remarks
FROM compared LEFT JOIN (FROM earlier WHERE change_op <> 'D') USING (account_id)
WHERE was_there <> is_there OR (is_there AND NOT is_same)
