WITH entries AS (
    SELECT *, CASE WHEN regexp_full_match(offset_json, '[+-]?[0-9]+')
                   THEN try_cast(offset_json AS BIGINT) END AS version
    FROM stream_offsets
), streams AS (
    SELECT coalesce(last(version ORDER BY batch_no) FILTER (version IS NOT NULL AND finished_at IS NOT NULL), 0)
               AS resume_version
    FROM entries GROUP BY stream_id
), cutoffs AS (
    SELECT expire_through, max(max(change_version)) OVER (ORDER BY expire_through) AS min_valid_version
    FROM (SELECT committed_at::DATE AS expire_through, change_version FROM commit_log)
    GROUP BY expire_through
)
SELECT expire_through, min_valid_version,
       (SELECT count(DISTINCT change_seq) FROM account_changes WHERE change_version <= min_valid_version)
           AS removed_changes,
       (SELECT count(*) FROM streams WHERE resume_version < min_valid_version) AS expired_streams
FROM cutoffs
