WITH parsed AS (
    SELECT record_id, price AS landed, regexp_full_match(trim(price, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS well_formed
    FROM device_changes
)
SELECT record_id,
       CASE WHEN well_formed THEN try_cast(landed AS DECIMAL(12, 2)) END AS price,
       CASE WHEN landed IS NULL THEN 'missing'
            WHEN NOT well_formed THEN 'malformed'
            WHEN try_cast(landed AS DECIMAL(12, 2)) IS NULL THEN 'overflow'
            WHEN length(rtrim(split_part(landed, '.', 2), '0 ')) > 2 THEN 'rounded'
            ELSE 'exact' END AS status
FROM parsed
