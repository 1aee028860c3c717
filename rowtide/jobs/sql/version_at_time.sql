WITH hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(committed_at)), max(committed_at), INTERVAL 1 HOUR))
               AS hour_start
    FROM commit_log
)
SELECT hour_start,
       (SELECT coalesce(max(change_version), 0) FROM commit_log WHERE committed_at < hour_start) AS start_version,
       (SELECT count(*) FROM commit_log WHERE date_trunc('hour', committed_at) = hour_start) AS commits
FROM hours
