-- The totals of each job table, under the name that the job's settings give it.
SELECT coalesce(nullif(job.catalog, '') || '.' || nullif(dest_schema, '') || '.'
                || nullif(dest_metadata_table, ''), 'unassigned') AS table_name,
       count(*) AS table_rows, count(error) AS errors,
       count(*) FILTER (WHERE trimmed) AS trimmed_files, count(DISTINCT id) AS versions,
       CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(total_pages), 0) AS BIGINT) AS pages
FROM profile_history LEFT JOIN job_settings AS job USING (job_id)
GROUP BY ALL
