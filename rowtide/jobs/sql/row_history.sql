WITH states AS (
    SELECT *, CASE WHEN change_op = 'D' THEN 'absent'
                   ELSE json_array(holder_name, tier, parent_id, balance, opened_on, remarks)::VARCHAR END AS state
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, change_version ORDER BY change_seq DESC) = 1
), runs AS (
    SELECT *, lead(change_version) OVER (PARTITION BY account_id ORDER BY change_version) AS next_version,
           row_number() OVER (PARTITION BY account_id ORDER BY change_version)
           - row_number() OVER (PARTITION BY account_id, state ORDER BY change_version) AS run
    FROM states
)
SELECT account_id, min(change_version) AS valid_from_version,
       last(next_version ORDER BY change_version) AS valid_to_version,
       bool_or(next_version IS NULL) AS is_current,
       holder_name, tier, parent_id, balance, opened_on, remarks
FROM runs
WHERE change_op <> 'D'
GROUP BY account_id, run, holder_name, tier, parent_id, balance, opened_on, remarks
