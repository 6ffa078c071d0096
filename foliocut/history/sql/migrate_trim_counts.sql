-- Each distinct row with the pages that its copy really has.
WITH migrated AS (
    SELECT DISTINCT id, job_id, appended_at, CAST(size_bytes AS BIGINT) AS size_bytes, total_pages,
           pages_after_trim AS requested_pages,
           CASE WHEN trimmed AND total_pages IS NOT NULL AND pages_after_trim IS NOT NULL
                THEN least(total_pages, pages_after_trim) END AS pages_after_trim
    FROM profile_history
)
SELECT *, CAST(total_pages AS BIGINT) - pages_after_trim AS pages_dropped,
       pages_after_trim IS DISTINCT FROM requested_pages AS corrected
FROM migrated
