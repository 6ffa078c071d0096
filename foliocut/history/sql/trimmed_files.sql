-- Every record for which a copy was written.
SELECT id, modification_time, path, CAST(size_bytes AS BIGINT) AS size_bytes, total_pages,
       trimmed, trimmed_path, pages_after_trim, error
FROM profile_history
WHERE trimmed
