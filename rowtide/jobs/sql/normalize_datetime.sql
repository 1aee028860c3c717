WITH patterns AS (
    SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS day_text,
           '[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?' AS time_text,
           '(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))' AS offset_text
), trimmed AS (
    SELECT * REPLACE (
        trim(installed_on, ' ') AS installed_on,
        trim(seen_at, ' ') AS seen_at)
    FROM device_changes
), typed AS (
    SELECT record_id,
           CASE WHEN regexp_full_match(installed_on, day_text) AND installed_on >= '0001'
                THEN try_cast(installed_on AS DATE) END AS installed_on,
           CASE WHEN seen_at < '0001' THEN NULL
                WHEN regexp_full_match(seen_at, day_text || time_text) THEN try_cast(seen_at || 'Z' AS TIMESTAMPTZ)
                WHEN regexp_full_match(seen_at, day_text || time_text || offset_text)
                THEN try_cast(seen_at AS TIMESTAMPTZ) END AS seen_at
    FROM trimmed, patterns
)
SELECT typed.*,
       (raw.installed_on IS NOT NULL AND typed.installed_on IS NULL)::INTEGER
       + (raw.seen_at IS NOT NULL AND typed.seen_at IS NULL)::INTEGER AS bad_values
FROM typed JOIN device_changes raw USING (record_id)
