-- Files per volume in page buckets that double.
WITH latest AS (
    SELECT * FROM profile_history
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
), buckets AS (
    SELECT volume,
           CAST(CASE WHEN total_pages = 0 THEN 0
                     ELSE pow(2, ceil(log2(greatest(total_pages, 1)))) END
                AS BIGINT) AS up_to_pages,
           count(*) AS files, CAST(sum(total_pages) AS BIGINT) AS pages
    FROM latest
    WHERE total_pages >= 0
    GROUP BY ALL
)
SELECT *, sum(files) OVER (PARTITION BY volume ORDER BY up_to_pages)
              / CAST(sum(files) OVER (PARTITION BY volume) AS DOUBLE) AS cumulative_share
FROM buckets
