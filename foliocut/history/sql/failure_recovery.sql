-- For each path that ever failed, its first failure and the first success after that.
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY appended_at, job_id, id) AS attempt_no
    FROM (SELECT DISTINCT * FROM profile_history)
), paths AS (
    SELECT path, count(*) AS attempts, count(error) AS failures,
           min(attempt_no) FILTER (WHERE error IS NOT NULL) AS failure_no,
           last(error IS NOT NULL ORDER BY attempt_no) AS still_failing
    FROM attempts
    GROUP BY path
)
SELECT paths.path, paths.attempts, failures, failure.appended_at AS first_failed_at,
       recovery.appended_at AS recovered_at,
       recovery.modification_time <> failure.modification_time AS file_changed, still_failing
FROM paths
JOIN attempts AS failure ON failure.path = paths.path AND failure.attempt_no = failure_no
LEFT JOIN attempts AS recovery
       ON recovery.path = paths.path AND recovery.attempt_no > failure_no AND recovery.error IS NULL
QUALIFY row_number() OVER (PARTITION BY paths.path ORDER BY recovery.attempt_no) = 1
