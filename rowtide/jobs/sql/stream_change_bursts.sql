WITH gaps AS (
    SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY account_id ORDER BY landed_at) AS gap
    FROM account_changes
), bursts AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTE) OVER (PARTITION BY account_id ORDER BY landed_at) AS burst
    FROM gaps
)
SELECT account_id, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT change_seq) AS changes, max(change_version) AS last_version,
       last(change_op ORDER BY change_version, change_seq) AS last_op
FROM bursts
GROUP BY account_id, burst
