WITH newest AS (SELECT max(change_version) AS version FROM account_changes GROUP BY account_id)
SELECT version - 1 AS start_version, version AS end_version, count(*) AS feed_rows
FROM newest
WHERE version > 60000000 AND version <= 90000000
GROUP BY version
