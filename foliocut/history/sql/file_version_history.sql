-- Each path's versions in the order in which they were first met.
WITH versions AS (
    SELECT path, modification_time, min(appended_at) AS valid_from,
           last(total_pages ORDER BY appended_at, job_id, id)
               FILTER (WHERE total_pages IS NOT NULL) AS total_pages
    FROM profile_history
    GROUP BY path, modification_time
)
SELECT path, modification_time, CAST(row_number() OVER in_order AS INTEGER) AS version_no,
       valid_from, lead(valid_from) OVER in_order AS valid_to, total_pages,
       CAST(total_pages AS BIGINT) - lag(total_pages) OVER in_order AS page_change
FROM versions
WINDOW in_order AS (PARTITION BY path ORDER BY valid_from, modification_time)
