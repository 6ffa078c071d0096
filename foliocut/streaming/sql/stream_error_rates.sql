-- Each job's failure rate in the week from every UTC midnight.
WITH windowed AS (
    SELECT job_id, error,
           to_timestamp((floor(epoch_us(appended_at) / 86400000000) - unnest(range(7))) * 86400)
               AS window_start
    FROM (SELECT DISTINCT * FROM profile_history)
    WHERE error IS DISTINCT FROM 'Path is not a PDF file.'
)
SELECT job_id, window_start, count(*) AS attempts, count(error) AS errors,
       errors / attempts AS error_rate, attempts >= 5 AND 4 * errors >= attempts AS alert
FROM windowed
GROUP BY job_id, window_start
