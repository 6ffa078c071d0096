-- Each path's latest attempt.
SELECT id, modification_time, path, CAST(size_bytes AS BIGINT) AS size_bytes, total_pages,
       trimmed, trimmed_path, pages_after_trim, error, job_id, appended_at
FROM profile_history
QUALIFY row_number() OVER (PARTITION BY path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
