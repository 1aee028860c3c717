WITH sizes AS (
    SELECT change_version, count(*) AS size
    FROM (SELECT DISTINCT change_version, change_seq FROM account_changes
          UNION ALL
          SELECT DISTINCT change_version, change_seq FROM stock_changes)
    GROUP BY change_version
)
SELECT writer_app, count(*) AS commits, sum(size)::BIGINT AS changes,
       list(size ORDER BY size)[(count(*) + 1) // 2] AS median_size,
       list(size ORDER BY size)[(99 * count(*) + 99) // 100] AS p99_size,
       max(size) AS max_size, count(*) FILTER (size > 1000) AS over_cap
FROM sizes LEFT JOIN commit_log USING (change_version)
GROUP BY writer_app
