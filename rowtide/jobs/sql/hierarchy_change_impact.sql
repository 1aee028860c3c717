WITH RECURSIVE changed AS (
    SELECT account_id AS id, max(change_version) AS version FROM account_changes
    WHERE change_version > 90000000 GROUP BY account_id
), walks AS (
    SELECT account_id, account_id AS id, [account_id] AS visited FROM accounts
    UNION ALL
    SELECT w.account_id, a.parent_id, list_append(w.visited, a.parent_id)
    FROM walks w JOIN accounts a ON a.account_id = w.id
    WHERE w.id NOT IN (SELECT id FROM changed) AND NOT list_contains(w.visited, a.parent_id)
)
SELECT account_id, id AS changed_id, (len(visited) - 1)::INTEGER AS hops, version AS changed_version
FROM walks JOIN changed USING (id)
