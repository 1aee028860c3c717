WITH RECURSIVE newest AS (SELECT max(change_version) AS version FROM account_changes GROUP BY account_id),
ranked AS MATERIALIZED (
    SELECT version, row_number() OVER (ORDER BY version) AS row_no, count(*) OVER (ORDER BY version) AS rows_done,
           dense_rank() OVER (ORDER BY version) AS versions_done, count(*) OVER () AS all_rows
    FROM newest WHERE version > 0
), chain AS (
    SELECT 0::BIGINT AS batch_no, 0::BIGINT AS start_version, version AS end_version, rows_done AS feed_rows,
           versions_done AS version_count, rows_done, versions_done, all_rows
    FROM ranked WHERE row_no = least(100, all_rows)
    UNION ALL
    SELECT c.batch_no + 1, c.end_version, r.version, r.rows_done - c.rows_done, r.versions_done - c.versions_done,
           r.rows_done, r.versions_done, r.all_rows
    FROM chain c JOIN ranked r ON r.row_no = least(c.rows_done + 100, c.all_rows)
    WHERE c.rows_done < c.all_rows
)
SELECT batch_no, start_version, end_version, feed_rows, version_count FROM chain
