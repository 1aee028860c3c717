WITH erased AS (
  SELECT account_id FROM account_changes GROUP BY 1 HAVING last(change_op ORDER BY change_version, change_seq) = 'D'
  EXCEPT
  SELECT account_id FROM accounts
), naming AS (
  SELECT message_id
  FROM (SELECT message_id, unnest(string_split(body_json, '"account_id":')[2:]) AS rest FROM feed_messages)
  JOIN erased ON regexp_extract(ltrim(rest, ' '), '^-?[0-9]+') = account_id::VARCHAR
)
SELECT DISTINCT 'log' AS store, change_seq AS row_id, account_id,
       if(account_id IN (FROM erased), NULL, holder_name) AS holder_name,
       if(account_id IN (FROM erased), NULL, remarks) AS remarks, NULL::VARCHAR AS body_json
FROM account_changes
UNION ALL
SELECT 'replica', account_id, account_id, holder_name, remarks, NULL FROM account_replica ANTI JOIN erased USING (account_id)
UNION ALL
SELECT 'messages', message_id, NULL, NULL, NULL, if(message_id IN (FROM naming), NULL, body_json) FROM feed_messages
