-- The base names that several PDFs of a volume share.
SELECT volume, string_split(path, '/')[-1] AS base_name, count(*) AS files,
       CAST(sum(length) AS BIGINT) AS total_bytes,
       first(path ORDER BY modification_time DESC, path) AS newest_path
FROM source_files
WHERE ends_with(lower(path), '.pdf')
GROUP BY volume, base_name
HAVING count(*) > 1
