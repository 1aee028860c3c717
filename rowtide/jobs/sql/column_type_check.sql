WITH elements AS (
    SELECT *, CASE WHEN field_type LIKE 'array<%>' THEN field_type[7:-2] ELSE field_type END AS element
    FROM tracked_columns
), checked AS (
    SELECT *,
           CASE WHEN starts_with(field_type, 'array<array<') THEN 'nested_array'
                WHEN field_type = 'array<bigint>' AND type_hint = 'binarylong' THEN 'binary_array'
                WHEN element IN ('boolean', 'tinyint', 'smallint', 'int', 'bigint', 'float', 'double', 'string',
                                 'binary', 'date', 'timestamp')
                     OR regexp_full_match(element, 'decimal\([0-9]+,[0-9]+\)') THEN 'ok'
                ELSE 'unsupported' END AS verdict
    FROM elements
)
SELECT dbtable, field_name, verdict,
       CASE WHEN verdict <> 'ok' THEN NULL
            WHEN field_type = 'bigint' AND type_hint = 'binarylong' THEN 'binary_long'
            WHEN field_type = 'string' AND type_hint = 'rowid' THEN 'row_id'
            WHEN field_type = 'timestamp' AND type_hint = 'logical_time_type' THEN 'time_of_day'
            ELSE 'plain' END AS decode_as,
       dbtable NOT IN (SELECT dbtable FROM checked WHERE verdict <> 'ok') AS table_ok
FROM checked
