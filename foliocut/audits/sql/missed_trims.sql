-- The readable files of trim jobs whose latest version was never copied.
WITH latest AS (
    SELECT *, bool_or(trimmed) OVER (PARTITION BY job_id, path, id) AS copied
    FROM profile_history
    WHERE job_id IN (SELECT job_id FROM job_settings WHERE mode = 'profile_and_trim')
    QUALIFY row_number() OVER (PARTITION BY job_id, path ORDER BY appended_at DESC, id DESC) = 1
)
SELECT job_id, path, modification_time, total_pages,
       CASE WHEN error IS NULL THEN 'profiled_only' ELSE 'write_failed' END AS cause
FROM latest
WHERE total_pages IS NOT NULL AND NOT copied
