-- The largest limit that keeps at most half of a volume's pages, found by bisection.
WITH RECURSIVE latest AS (
    SELECT * FROM profile_history
    QUALIFY row_number() OVER (
        PARTITION BY path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
), volumes AS (
    SELECT volume, list(CAST(total_pages AS BIGINT)) AS counts,
           CAST(sum(total_pages) AS BIGINT) AS pages
    FROM latest
    WHERE total_pages > 0
    GROUP BY volume
), bounds AS (
    SELECT volume, CAST(0 AS BIGINT) AS fits, list_max(counts) AS too_high FROM volumes
    UNION ALL
    SELECT volume, if(in_budget, middle, fits), if(in_budget, too_high, middle)
    FROM (
        SELECT *, (fits + too_high) // 2 AS middle,
               list_sum([least(n, (fits + too_high) // 2) FOR n IN counts]) <= pages // 2
                   AS in_budget
        FROM bounds JOIN volumes USING (volume)
        WHERE too_high > fits + 1
    )
)
SELECT volume, pages, pages // 2 AS budget, CAST(fits AS INTEGER) AS page_limit,
       CAST(list_sum([least(n, fits) FOR n IN counts]) AS BIGINT) AS pages_kept,
       len([n FOR n IN counts IF n > fits]) AS files_cut
FROM bounds JOIN volumes USING (volume)
WHERE too_high = fits + 1
