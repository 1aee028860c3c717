WITH last_change AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), counted AS (
    SELECT opened_on, 1 AS held, (account_id IN (SELECT account_id FROM last_change))::INTEGER AS removed, 0 AS added
    FROM account_replica
    UNION ALL
    SELECT a.opened_on, 0, 0, 1 FROM accounts a JOIN last_change c USING (account_id) WHERE c.change_op <> 'D'
)
SELECT date_trunc('month', opened_on)::DATE AS opened_month, sum(held)::BIGINT AS rows_before,
       sum(removed)::BIGINT AS rows_removed, sum(added)::BIGINT AS rows_added,
       sum(held - removed + added)::BIGINT AS rows_after
FROM counted
GROUP BY opened_month
HAVING sum(removed + added) > 0
