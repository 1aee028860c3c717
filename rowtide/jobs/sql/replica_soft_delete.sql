WITH last_change AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), last_values AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000 AND change_op <> 'D'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), known AS (
    SELECT account_id, holder_name, tier, parent_id, balance, opened_on, remarks FROM last_values
    UNION ALL
    SELECT account_id, holder_name, tier, parent_id, balance, opened_on, remarks FROM account_replica
    WHERE account_id NOT IN (SELECT account_id FROM last_values)
)
SELECT account_id, k.holder_name, k.tier, k.parent_id, k.balance, k.opened_on, k.remarks,
       coalesce(c.change_op = 'D', false) AS is_deleted,
       CASE WHEN c.change_op = 'D' THEN c.change_version END AS deleted_version
FROM known k FULL JOIN last_change c USING (account_id)
