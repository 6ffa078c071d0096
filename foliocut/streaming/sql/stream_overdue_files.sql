-- The notices whose file version had no record 24 hours later.
WITH expected AS (
    SELECT DISTINCT *, noticed_at + INTERVAL 24 HOUR AS deadline
    FROM file_notices
    WHERE path IS NOT NULL AND modification_time IS NOT NULL
)
SELECT notice_id, volume, path, deadline
FROM expected
WHERE deadline < (SELECT max(appended_at) FROM profile_history)
  AND NOT EXISTS (
      FROM profile_history AS record
      WHERE regexp_replace(record.path, '^file:', '') = regexp_replace(expected.path, '^file:', '')
        AND record.modification_time = expected.modification_time
        AND record.appended_at <= deadline)
