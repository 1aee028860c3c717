WITH changes AS (
    SELECT change_version, change_seq AS account_seq, NULL AS stock_seq, landed_at FROM account_changes
    UNION ALL
    SELECT change_version, NULL, change_seq, landed_at FROM stock_changes
)
SELECT change_version, count(DISTINCT account_seq) AS account_rows, count(DISTINCT stock_seq) AS stock_rows,
       committed_at, writer_app, max(landed_at) AS last_landed_at,
       epoch_us(max(landed_at)) - epoch_us(committed_at) AS lag_micros
FROM changes LEFT JOIN commit_log USING (change_version)
GROUP BY change_version, committed_at, writer_app
