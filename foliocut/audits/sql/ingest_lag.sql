-- Percentiles of the wait from a version's first notice to its first record.
WITH noticed AS (
    SELECT volume, regexp_replace(path, '^file:', '') AS plain, modification_time,
           min(epoch_us(noticed_at)) AS noticed_us
    FROM file_notices
    WHERE path IS NOT NULL AND modification_time IS NOT NULL
    GROUP BY ALL
), recorded AS (
    SELECT regexp_replace(path, '^file:', '') AS plain, modification_time,
           min(epoch_us(appended_at)) AS recorded_us
    FROM profile_history
    GROUP BY ALL
), volumes AS (
    SELECT volume, count(*) AS versions, count(recorded_us) AS ingested,
           list_sort(list(greatest(recorded_us - noticed_us, 0) // 1000000)
               FILTER (WHERE recorded_us IS NOT NULL)) AS lags
    FROM noticed LEFT JOIN recorded USING (plain, modification_time)
    GROUP BY volume
)
SELECT volume, versions, ingested, lags[(ingested + 1) // 2] AS p50_seconds,
       lags[(95 * ingested + 99) // 100] AS p95_seconds, lags[ingested] AS max_seconds
FROM volumes
