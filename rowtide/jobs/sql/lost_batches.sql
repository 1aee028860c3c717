WITH entries AS (
    SELECT *, CASE WHEN regexp_full_match(offset_json, '[+-]?[0-9]+')
                   THEN try_cast(offset_json AS BIGINT) END AS version
    FROM stream_offsets
), batches AS (
    SELECT *, lag(version, 1, 0) OVER (PARTITION BY stream_id ORDER BY batch_no) AS start_version,
           version AS end_version
    FROM entries WHERE version IS NOT NULL
),
newest AS (SELECT max(change_version) AS version FROM account_changes GROUP BY account_id),
counted AS (
    SELECT stream_id, batch_no, start_version, end_version,
           (SELECT count(*) FROM newest n WHERE n.version > start_version AND n.version <= end_version) AS lost_rows
    FROM batches WHERE finished_at IS NOT NULL AND rows_read = 0
)
SELECT * FROM counted WHERE lost_rows > 0
