WITH trimmed AS (
    SELECT * REPLACE (
        trim(is_online, ' ') AS is_online,
        trim(signal_db, ' ') AS signal_db,
        trim(channel_no, ' ') AS channel_no,
        trim(boot_count, ' ') AS boot_count,
        trim(bytes_sent, ' ') AS bytes_sent,
        trim(temperature, ' ') AS temperature,
        trim(latitude, ' ') AS latitude)
    FROM device_changes
), typed AS (
    SELECT record_id, device_label,
           CASE WHEN lower(is_online) IN ('true', '1') THEN true
                WHEN lower(is_online) IN ('false', '0') THEN false END AS is_online,
           CASE WHEN regexp_full_match(signal_db, '[+-]?[0-9]+') THEN try_cast(signal_db AS TINYINT) END
               AS signal_db,
           CASE WHEN regexp_full_match(channel_no, '[+-]?[0-9]+') THEN try_cast(channel_no AS SMALLINT) END
               AS channel_no,
           CASE WHEN regexp_full_match(boot_count, '[+-]?[0-9]+') THEN try_cast(boot_count AS INTEGER) END
               AS boot_count,
           CASE WHEN regexp_full_match(bytes_sent, '[+-]?[0-9]+') THEN try_cast(bytes_sent AS BIGINT) END
               AS bytes_sent,
           CASE WHEN regexp_full_match(temperature, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(temperature AS FLOAT)) THEN try_cast(temperature AS FLOAT) END AS temperature,
           CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(latitude AS DOUBLE)) THEN try_cast(latitude AS DOUBLE) END AS latitude
    FROM trimmed
)
SELECT typed.*,
       (raw.is_online IS NOT NULL AND typed.is_online IS NULL)::INTEGER
       + (raw.signal_db IS NOT NULL AND typed.signal_db IS NULL)::INTEGER
       + (raw.channel_no IS NOT NULL AND typed.channel_no IS NULL)::INTEGER
       + (raw.boot_count IS NOT NULL AND typed.boot_count IS NULL)::INTEGER
       + (raw.bytes_sent IS NOT NULL AND typed.bytes_sent IS NULL)::INTEGER
       + (raw.temperature IS NOT NULL AND typed.temperature IS NULL)::INTEGER
       + (raw.latitude IS NOT NULL AND typed.latitude IS NULL)::INTEGER AS bad_values
FROM typed JOIN device_changes raw USING (record_id)
