SELECT (SELECT max(change_version)
        FROM (SELECT change_version FROM commit_log
              UNION ALL SELECT change_version FROM account_changes
              UNION ALL SELECT change_version FROM stock_changes)) AS current_version,
       (SELECT max(change_version) FROM account_changes) AS accounts_version,
       (SELECT max(change_version) FROM stock_changes) AS stock_version
