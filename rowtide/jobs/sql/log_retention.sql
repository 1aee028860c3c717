WITH expiry AS (
    SELECT coalesce(max(change_version), 0) AS version FROM commit_log
    WHERE committed_at <= (SELECT max(committed_at) - INTERVAL 336 HOUR FROM commit_log)
)
SELECT 'accounts' AS dbtable, (FROM expiry) AS min_valid_version,
       count(DISTINCT change_seq) FILTER (change_version <= (FROM expiry)) AS removed_changes,
       count(DISTINCT change_seq) FILTER (change_version > (FROM expiry)) AS kept_changes,
       min(change_version) FILTER (change_version > (FROM expiry)) AS oldest_kept_version
FROM account_changes
UNION ALL
SELECT 'stock_levels' AS dbtable, (FROM expiry) AS min_valid_version,
       count(DISTINCT change_seq) FILTER (change_version <= (FROM expiry)) AS removed_changes,
       count(DISTINCT change_seq) FILTER (change_version > (FROM expiry)) AS kept_changes,
       min(change_version) FILTER (change_version > (FROM expiry)) AS oldest_kept_version
FROM stock_changes
