SELECT *,
       max(change_version) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING
                                                              AND INTERVAL 1 MICROSECOND PRECEDING) AS high_version,
       row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1 AS is_newest
FROM (SELECT DISTINCT change_seq, change_version, account_id, landed_at FROM account_changes)
QUALIFY change_version < high_version
