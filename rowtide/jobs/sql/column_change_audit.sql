WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_version, change_seq) AS step
    FROM (SELECT DISTINCT * FROM account_changes)
), fields AS (
    SELECT c.change_seq, c.change_version, c.account_id,
           unnest(['holder_name', 'tier', 'parent_id', 'balance', 'opened_on', 'remarks']) AS field_name,
           unnest([p.holder_name, p.tier, p.parent_id::VARCHAR, p.balance::VARCHAR, p.opened_on::VARCHAR,
                   p.remarks]) AS old_value,
           unnest([c.holder_name, c.tier, c.parent_id::VARCHAR, c.balance::VARCHAR, c.opened_on::VARCHAR,
                   c.remarks]) AS new_value
    FROM changes c JOIN changes p ON p.account_id = c.account_id AND p.step = c.step - 1
    WHERE c.change_op = 'U' AND p.change_op <> 'D'
)
SELECT * FROM fields WHERE old_value IS DISTINCT FROM new_value
