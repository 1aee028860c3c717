WITH entries AS (
    SELECT *, CASE WHEN regexp_full_match(offset_json, '[+-]?[0-9]+')
                   THEN try_cast(offset_json AS BIGINT) END AS version
    FROM stream_offsets
)
SELECT stream_id,
       max(batch_no) FILTER (version IS NOT NULL AND finished_at IS NOT NULL) AS last_batch_no,
       coalesce(last(version ORDER BY batch_no) FILTER (version IS NOT NULL AND finished_at IS NOT NULL), 0)
           AS resume_version,
       last(CASE WHEN finished_at IS NULL THEN version END ORDER BY batch_no) AS replay_to_version,
       count(*) - count(version) AS bad_offsets
FROM entries
GROUP BY stream_id
