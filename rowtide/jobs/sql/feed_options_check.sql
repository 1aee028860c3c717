WITH parsed AS (
    SELECT feed_id, jdbc_url, trim(dbtable, ' ') AS dbtable, suggested_max_changes AS cap,
           [trim(name, ' ') FOR name IN string_split(coalesce(primary_key_columns, ''), ',')] AS names
    FROM feed_options
), checked AS (
    SELECT *,
           CASE WHEN coalesce(jdbc_url, '') = '' THEN 'no_url'
                WHEN NOT EXISTS (FROM tracked_columns c WHERE c.dbtable = p.dbtable) THEN 'unknown_table'
                WHEN list_contains(names, '') THEN 'empty_key'
                WHEN list_unique(names) < len(names) THEN 'repeated_key'
                WHEN len(names) > (SELECT count(*) FROM tracked_columns c
                                   WHERE c.dbtable = p.dbtable AND list_contains(p.names, c.field_name))
                THEN 'unknown_key'
                WHEN cap IS NOT NULL
                     AND NOT (regexp_full_match(cap, '[+-]?[0-9]+') AND try_cast(cap AS INTEGER) IS NOT NULL)
                THEN 'bad_cap' END AS problem
    FROM parsed p
)
SELECT feed_id,
       CASE WHEN problem IS NULL THEN dbtable END AS dbtable,
       CASE WHEN problem IS NULL THEN names END AS key_columns,
       CASE WHEN problem IS NULL THEN greatest(coalesce(try_cast(cap AS INTEGER), 1000), 0) END AS max_changes,
       problem
FROM checked
