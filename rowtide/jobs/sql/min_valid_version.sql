SELECT 'accounts' AS dbtable, newest_version, min_valid_version,
       (SELECT count(DISTINCT change_seq) FROM account_changes WHERE change_version <= min_valid_version)
           AS expired_changes
FROM (SELECT max(change_version) AS newest_version,
             greatest(coalesce(max(change_version), 0) - 50000000, 0) AS min_valid_version
      FROM account_changes)
UNION ALL
SELECT 'stock_levels' AS dbtable, newest_version, min_valid_version,
       (SELECT count(DISTINCT change_seq) FROM stock_changes WHERE change_version <= min_valid_version)
           AS expired_changes
FROM (SELECT max(change_version) AS newest_version,
             greatest(coalesce(max(change_version), 0) - 50000000, 0) AS min_valid_version
      FROM stock_changes)
