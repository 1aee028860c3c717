WITH net AS (
    SELECT max(change_version) AS SYS_CHANGE_VERSION,
           CASE WHEN last(change_op ORDER BY change_version, change_seq) = 'D' THEN 'D'
                WHEN first(change_op ORDER BY change_version, change_seq) = 'I' THEN 'I'
                ELSE 'U' END AS SYS_CHANGE_OPERATION,
           depot_code, sku_id
    FROM stock_changes
    WHERE change_version > 60000000
    GROUP BY depot_code, sku_id
)
SELECT * FROM net
