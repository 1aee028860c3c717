WITH patterns AS (
    SELECT '[0-9]{4}-[0-9]{2}-[0-9]{2}' AS day_text,
           '[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?' AS time_text,
           '(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))' AS offset_text
)
SELECT record_id, tag_list,
       [CASE WHEN regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN try_cast(x AS DECIMAL(12, 2)) END
        FOR x IN [trim(item, ' ') FOR item IN tariffs]] AS tariffs,
       [CASE WHEN regexp_full_match(x, day_text) AND x >= '0001' THEN try_cast(x AS DATE) END
        FOR x IN [trim(item, ' ') FOR item IN service_dates]] AS service_dates,
       [CASE WHEN x < '0001' THEN NULL
             WHEN regexp_full_match(x, day_text || time_text) THEN try_cast(x || 'Z' AS TIMESTAMPTZ)
             WHEN regexp_full_match(x, day_text || time_text || offset_text)
             THEN try_cast(x AS TIMESTAMPTZ) END
        FOR x IN [trim(item, ' ') FOR item IN alarm_times]] AS alarm_times
FROM device_changes, patterns
