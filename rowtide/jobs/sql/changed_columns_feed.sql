WITH held AS (
    SELECT * FROM account_changes
    WHERE change_version <= 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), pending AS (
    SELECT *, first_value(change_op) OVER (PARTITION BY account_id ORDER BY change_version, change_seq) AS first_op
    FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
)
SELECT p.change_version AS SYS_CHANGE_VERSION,
       CASE WHEN p.change_op = 'D' THEN 'D' WHEN p.first_op = 'I' THEN 'I' ELSE 'U' END AS SYS_CHANGE_OPERATION,
       p.account_id,
       CASE WHEN p.change_op = 'D' THEN []
            WHEN h.account_id IS NULL THEN ['holder_name', 'tier', 'parent_id', 'balance', 'opened_on', 'remarks']
            ELSE list_where(
                ['holder_name', 'tier', 'parent_id', 'balance', 'opened_on', 'remarks'],
                [p.holder_name IS DISTINCT FROM h.holder_name, p.tier IS DISTINCT FROM h.tier,
                 p.parent_id IS DISTINCT FROM h.parent_id, p.balance IS DISTINCT FROM h.balance,
                 p.opened_on IS DISTINCT FROM h.opened_on, p.remarks IS DISTINCT FROM h.remarks])
       END AS changed_columns
FROM pending p LEFT JOIN (FROM held WHERE change_op <> 'D') h ON h.account_id = p.account_id
