WITH counts AS (
    SELECT landed_at::DATE AS landed_day, account_id, count(DISTINCT change_seq) AS changes,
           count(DISTINCT change_version) AS version_count
    FROM account_changes GROUP BY ALL
)
SELECT landed_day, row_number() OVER (PARTITION BY landed_day ORDER BY changes DESC, account_id)::INTEGER AS day_rank,
       account_id, changes, version_count, changes / sum(changes) OVER (PARTITION BY landed_day) AS day_share
FROM counts
QUALIFY day_rank <= 10
