WITH last_change AS (
    SELECT * FROM account_changes
    WHERE change_version > 60000000
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY change_version DESC, change_seq DESC) = 1
), counted AS (
    SELECT tier, balance, true AS earlier FROM account_replica
    UNION ALL
    SELECT tier, balance, false FROM account_replica WHERE account_id NOT IN (SELECT account_id FROM last_change)
    UNION ALL
    SELECT a.tier, a.balance, false FROM accounts a JOIN last_change c USING (account_id) WHERE c.change_op <> 'D'
)
SELECT tier, count(*) FILTER (earlier) AS accounts_before, count(*) FILTER (NOT earlier) AS accounts_after,
       coalesce(sum(balance) FILTER (earlier), 0) AS balance_before,
       coalesce(sum(balance) FILTER (NOT earlier), 0) AS balance_after
FROM counted
GROUP BY tier
