WITH parsed AS (
    SELECT feed_id, jdbc_url, trim(dbtable, ' ') AS dbtable, suggested_max_changes AS cap,
           [trim(name, ' ') FOR name IN string_split(coalesce(primary_key_columns, ''), ',')] AS names
    FROM feed_options
), feeds AS (
    SELECT * FROM parsed p
    WHERE len(names) = (SELECT count(*) FROM tracked_columns c
                        WHERE c.dbtable = p.dbtable AND list_contains(p.names, c.field_name))
), fields AS (
    SELECT feed_id, len(names) AS key_count, list_position(names, field_name) AS key_no, c.*
    FROM feeds JOIN tracked_columns c USING (dbtable)
)
SELECT feed_id, 1 AS feed_position, 'SYS_CHANGE_VERSION' AS field_name, 'bigint' AS field_type,
       'system' AS field_role, true AS is_nullable
FROM feeds
UNION ALL
SELECT feed_id, 2, 'SYS_CHANGE_OPERATION', 'string', 'system', true FROM feeds
UNION ALL
SELECT feed_id, 2 + key_no, field_name, field_type, 'key', true FROM fields WHERE key_no IS NOT NULL
UNION ALL
SELECT feed_id, (2 + key_count + row_number() OVER (PARTITION BY feed_id ORDER BY field_no, field_name))::INTEGER,
       field_name, field_type, 'other', true
FROM fields WHERE key_no IS NULL
