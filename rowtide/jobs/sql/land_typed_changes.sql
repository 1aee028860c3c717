WITH firsts AS (
    SELECT * EXCLUDE (record_id), min(record_id) AS first_id FROM device_changes GROUP BY ALL
), trimmed AS (
    SELECT * REPLACE (
        trim(change_version, ' ') AS change_version,
        trim(change_op, ' ') AS change_op,
        trim(device_id, ' ') AS device_id)
    FROM device_changes
), typed AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(change_version, '[+-]?[0-9]+') THEN try_cast(change_version AS BIGINT) END
               AS change_version,
           CASE WHEN change_op IN ('I', 'U', 'D') THEN change_op END AS change_op,
           CASE WHEN regexp_full_match(device_id, '[+-]?[0-9]+') THEN try_cast(device_id AS BIGINT) END AS device_id
    FROM trimmed
)
SELECT *,
       CASE WHEN change_version IS NULL THEN 'bad_version'
            WHEN change_op IS NULL THEN 'bad_op'
            WHEN device_id IS NULL THEN 'bad_key'
            WHEN record_id IN (SELECT first_id FROM firsts) THEN 'landed'
            ELSE 'repeat' END AS status
FROM typed
