WITH last_change AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), applied AS (
    SELECT c.* FROM last_change c LEFT JOIN account_replica r USING (account_id)
    WHERE r.row_version IS NULL OR r.row_version < c.change_version
)
SELECT * EXCLUDE (edited_at) FROM account_replica WHERE account_id NOT IN (SELECT account_id FROM applied)
UNION ALL
SELECT a.*, c.change_version FROM accounts a JOIN applied c USING (account_id) WHERE c.change_op <> 'D'
