-- Attempts and paths per volume and outcome.
WITH attempts AS (
    SELECT DISTINCT *,
           CASE WHEN error IS NULL THEN 'ok'
                WHEN error = 'Path is not a PDF file.' THEN 'not_pdf'
                WHEN starts_with(error, 'PDF not found: ') THEN 'not_found'
                WHEN total_pages IS NULL THEN 'unreadable'
                ELSE 'write_failed' END AS outcome
    FROM profile_history
)
SELECT volume, outcome, count(*) AS attempts, count(DISTINCT path) AS paths,
       count(*) / CAST(sum(count(*)) OVER (PARTITION BY volume) AS DOUBLE) AS share,
       max(appended_at) AS last_seen
FROM attempts
GROUP BY volume, outcome
