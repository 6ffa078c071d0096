-- The pages and bytes that each job's stored copies save.
WITH claims AS (
    SELECT *, regexp_replace(trimmed_path, '^file:', '') AS copy_path
    FROM profile_history
    WHERE trimmed AND trimmed_path IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY copy_path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
), jobs AS (
    SELECT job_id, count(*) AS copies, CAST(sum(size_bytes) AS BIGINT) AS original_bytes,
           CAST(sum(length) AS BIGINT) AS copy_bytes,
           CAST(sum(greatest(0, CAST(total_pages AS BIGINT) - pages_after_trim)) AS BIGINT)
               AS pages_dropped,
           count(*) FILTER (WHERE length > size_bytes) AS grown
    FROM claims
    JOIN trimmed_copies ON copy_path = regexp_replace(trimmed_copies.path, '^file:', '')
    WHERE size_bytes IS NOT NULL AND total_pages IS NOT NULL AND pages_after_trim IS NOT NULL
    GROUP BY job_id
)
SELECT *, (original_bytes - copy_bytes) / nullif(original_bytes, 0) AS saved_share
FROM jobs
