-- Each volume's ten largest files.
WITH latest AS (
    SELECT * FROM profile_history
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
)
SELECT volume,
       CAST(row_number() OVER (PARTITION BY volume ORDER BY size_bytes DESC, path) AS INTEGER)
           AS size_rank,
       path, CAST(size_bytes AS BIGINT) AS size_bytes, total_pages,
       CASE WHEN total_pages > 0 THEN size_bytes / total_pages END AS bytes_per_page
FROM latest
WHERE size_bytes IS NOT NULL
QUALIFY size_rank <= 10
