-- The files whose copy was replaced by that of another file.
WITH claims AS (
    SELECT * FROM profile_history WHERE trimmed AND trimmed_path IS NOT NULL
), owners AS (
    SELECT trimmed_path, path AS owner_path, appended_at AS owner_written_at
    FROM claims
    QUALIFY row_number() OVER (
        PARTITION BY trimmed_path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
)
SELECT trimmed_path, path, max(appended_at) AS written_at, owner_path, owner_written_at
FROM claims JOIN owners USING (trimmed_path)
WHERE path <> owner_path
GROUP BY trimmed_path, path, owner_path, owner_written_at
