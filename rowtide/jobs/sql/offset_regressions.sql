WITH entries AS (
    SELECT *, CASE WHEN regexp_full_match(offset_json, '[+-]?[0-9]+')
                   THEN try_cast(offset_json AS BIGINT) END AS version
    FROM stream_offsets
), compared AS (
    SELECT stream_id, batch_no, version AS end_version,
           max(version) OVER (PARTITION BY stream_id ORDER BY batch_no) AS high_version
    FROM entries WHERE version IS NOT NULL
)
SELECT *, (SELECT count(DISTINCT change_seq) FROM account_changes
           WHERE change_version > end_version AND change_version <= high_version) AS repeated_changes
FROM compared
WHERE end_version < high_version
