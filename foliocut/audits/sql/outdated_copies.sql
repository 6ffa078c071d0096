-- The stored copies whose source has been overwritten or removed.
WITH claims AS (
    SELECT regexp_replace(trimmed_path, '^file:', '') AS copy_path,
           regexp_replace(path, '^file:', '') AS source_path, modification_time AS copied_version
    FROM profile_history
    WHERE trimmed AND trimmed_path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY copy_path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
), present AS (
    SELECT regexp_replace(path, '^file:', '') AS source_path,
           max(modification_time) AS present_version
    FROM (FROM source_files UNION ALL FROM trimmed_copies)
    GROUP BY source_path
)
SELECT copy_path, length AS copy_bytes, source_path,
       CASE WHEN present_version IS NULL THEN 'source_gone' ELSE 'source_changed' END AS cause,
       copied_version, present_version
FROM claims
JOIN trimmed_copies ON copy_path = regexp_replace(trimmed_copies.path, '^file:', '')
LEFT JOIN present USING (source_path)
WHERE present_version IS DISTINCT FROM copied_version
