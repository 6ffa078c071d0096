-- Each commit's work, its repeated work and the pause before it.
WITH attempts AS (
    SELECT *, appended_at > min(appended_at) OVER (PARTITION BY job_id, id) AS repeated
    FROM (SELECT DISTINCT * FROM profile_history)
), commits AS (
    SELECT job_id, appended_at, count(*) AS files, count(error) AS errors,
           CAST(coalesce(sum(total_pages), 0) AS BIGINT) AS pages,
           count(*) FILTER (WHERE repeated) AS repeated_files,
           CAST(coalesce(sum(total_pages) FILTER (WHERE repeated), 0) AS BIGINT) AS repeated_pages
    FROM attempts
    GROUP BY job_id, appended_at
)
SELECT *,
       (epoch_us(appended_at) - epoch_us(lag(appended_at) OVER in_order)) // 1000000 AS gap_seconds,
       CAST(sum(files) OVER in_order AS BIGINT) AS files_so_far
FROM commits
WINDOW in_order AS (PARTITION BY job_id ORDER BY appended_at)
