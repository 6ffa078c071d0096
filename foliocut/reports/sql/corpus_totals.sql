-- Totals of each path's latest profile per volume, schema and catalog, and overall.
WITH latest AS (
    SELECT * FROM profile_history
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
), members AS (
    SELECT 'volume' AS level, volume AS name, latest.*
    FROM storage_volumes LEFT JOIN latest USING (volume)
    UNION ALL
    SELECT 'schema', catalog_name || '.' || schema_name, latest.*
    FROM storage_volumes LEFT JOIN latest USING (volume)
    UNION ALL
    SELECT 'catalog', catalog_name, latest.*
    FROM storage_volumes LEFT JOIN latest USING (volume)
    UNION ALL
    SELECT 'all', '*', latest.* FROM (SELECT 1) LEFT JOIN latest ON true
)
SELECT level, name, count(path) AS files, count(error) AS errors,
       count(*) FILTER (WHERE trimmed) AS trimmed_files,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(total_pages), 0) AS BIGINT) AS pages
FROM members
GROUP BY level, name
