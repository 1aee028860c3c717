WITH changes AS (
    SELECT *, lag(change_op) OVER (PARTITION BY account_id ORDER BY change_version, change_seq) AS previous_op
    FROM (SELECT DISTINCT change_seq, change_version, change_op, account_id FROM account_changes)
)
SELECT *, 'insert_on_live' AS problem FROM changes WHERE change_op = 'I' AND previous_op IN ('I', 'U')
UNION ALL
SELECT *, 'update_on_deleted' FROM changes WHERE change_op = 'U' AND previous_op = 'D'
UNION ALL
SELECT *, 'delete_on_deleted' FROM changes WHERE change_op = 'D' AND previous_op = 'D'
UNION ALL
SELECT *, 'unknown_op' FROM changes WHERE change_op NOT IN ('I', 'U', 'D')
UNION ALL
SELECT *, 'unknown_commit' FROM changes WHERE change_version NOT IN (SELECT change_version FROM commit_log)
