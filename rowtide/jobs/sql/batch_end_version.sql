WITH entries AS (
    SELECT *, CASE WHEN regexp_full_match(offset_json, '[+-]?[0-9]+')
                   THEN try_cast(offset_json AS BIGINT) END AS version
    FROM stream_offsets
), streams AS (
    SELECT stream_id,
           coalesce(last(version ORDER BY batch_no) FILTER (version IS NOT NULL AND finished_at IS NOT NULL), 0)
               AS resume_version
    FROM entries GROUP BY stream_id
),
newest AS (SELECT max(change_version) AS version FROM account_changes GROUP BY account_id),
batch AS (
    SELECT stream_id, version FROM streams JOIN newest ON version > resume_version
    QUALIFY rank() OVER (PARTITION BY stream_id ORDER BY version) <= 100
)
SELECT stream_id, resume_version AS start_version, coalesce(max(version), resume_version) AS end_version,
       count(version) AS batch_rows
FROM streams LEFT JOIN batch USING (stream_id)
GROUP BY stream_id, resume_version
