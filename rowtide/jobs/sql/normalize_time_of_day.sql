WITH parsed AS (
    SELECT record_id, wake_time AS landed,
           CASE WHEN regexp_full_match(trim(wake_time, ' '), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')
                THEN '1970-01-01 ' || trim(wake_time, ' ') END AS clock
    FROM device_changes
)
SELECT record_id, (clock || 'Z')::TIMESTAMPTZ AS wake_time, (clock || '-03:00')::TIMESTAMPTZ AS wake_time_zoned,
       landed IS NOT NULL AND clock IS NULL AS is_bad
FROM parsed
