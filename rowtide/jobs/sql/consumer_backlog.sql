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
sizes AS (SELECT change_version, count(DISTINCT change_seq) AS changes FROM account_changes GROUP BY ALL)
SELECT stream_id, resume_version,
       (SELECT coalesce(sum(changes), 0)::BIGINT FROM sizes WHERE change_version > resume_version)
           AS pending_changes,
       (SELECT count(*) FROM newest WHERE version > resume_version) AS pending_rows,
       resume_version < (SELECT greatest(coalesce(max(version), 0) - 50000000, 0) FROM newest) AS is_expired
FROM streams
