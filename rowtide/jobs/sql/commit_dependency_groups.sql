WITH RECURSIVE touches AS (
    SELECT DISTINCT depot_code, sku_id, change_version FROM stock_changes WHERE change_version > 90000000
), steps AS (
    SELECT change_version AS later,
           lag(change_version) OVER (PARTITION BY depot_code, sku_id ORDER BY change_version) AS earlier
    FROM touches
    QUALIFY earlier IS NOT NULL
), links AS (
    SELECT earlier AS here, later AS there FROM steps UNION SELECT later, earlier FROM steps
), reached AS (
    SELECT change_version AS origin, change_version FROM touches
    WHERE change_version NOT IN (SELECT later FROM steps)
    UNION
    SELECT origin, there FROM reached JOIN links ON here = change_version WHERE there > origin
)
SELECT *, count(*) OVER (PARTITION BY group_version) AS group_commits,
       row_number() OVER (PARTITION BY group_version ORDER BY change_version) AS replay_position
FROM (SELECT change_version, min(origin) AS group_version FROM reached GROUP BY change_version)
