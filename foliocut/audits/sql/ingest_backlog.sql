-- Stored files per volume and ingest state.
WITH files AS (
    SELECT volume, length, modification_time, regexp_replace(path, '^file:', '') AS plain
    FROM source_files
), history AS (
    SELECT modification_time, regexp_replace(path, '^file:', '') AS plain FROM profile_history
), notices AS (
    SELECT modification_time, regexp_replace(path, '^file:', '') AS plain FROM file_notices
), states AS (
    SELECT *,
           CASE WHEN EXISTS (FROM history AS h WHERE h.plain = f.plain
                             AND h.modification_time = f.modification_time) THEN 'seen'
                WHEN EXISTS (FROM history AS h WHERE h.plain = f.plain) THEN 'overwritten'
                ELSE 'new' END AS state,
           EXISTS (FROM notices AS n WHERE n.plain = f.plain
                   AND n.modification_time = f.modification_time) AS noticed
    FROM files AS f
)
SELECT volume, state, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes,
       min(modification_time) AS oldest_modified, count(*) FILTER (WHERE NOT noticed) AS unnoticed
FROM states
GROUP BY volume, state
