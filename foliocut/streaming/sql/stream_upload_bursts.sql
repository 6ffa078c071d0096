-- Each volume's runs of notices with no gap over 30 minutes.
WITH gaps AS (
    SELECT *, epoch_us(noticed_at) - epoch_us(
               lag(noticed_at) OVER (PARTITION BY volume ORDER BY noticed_at)) AS gap_us
    FROM (SELECT DISTINCT * FROM file_notices)
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap_us > 1800000000)
               OVER (PARTITION BY volume ORDER BY noticed_at) AS burst_no
    FROM gaps
)
SELECT volume, min(noticed_at) AS first_at, max(noticed_at) AS last_at, count(*) AS notices,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes
FROM numbered
GROUP BY volume, burst_no
