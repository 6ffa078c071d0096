-- The last row of each job and file version, and how many rows it stands for.
SELECT job_id, id, modification_time, path, CAST(size_bytes AS BIGINT) AS size_bytes, total_pages,
       trimmed, trimmed_path, pages_after_trim, error, appended_at,
       min(appended_at) OVER (PARTITION BY job_id, id) AS first_appended_at,
       count(*) OVER (PARTITION BY job_id, id) AS rows_merged
FROM profile_history
QUALIFY row_number() OVER (PARTITION BY job_id, id ORDER BY appended_at DESC) = 1
