WITH changes AS (SELECT DISTINCT * FROM account_changes)
SELECT *, count(*) OVER (PARTITION BY account_id) AS folded_changes
FROM changes
WHERE change_version <= 60000000
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
UNION ALL
SELECT *, 1 FROM changes WHERE change_version > 60000000
