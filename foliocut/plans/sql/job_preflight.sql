-- Per job, why it is rejected, or else its workload and what its copies would overwrite.
WITH filled AS (
    SELECT * REPLACE (coalesce(trim_to_pages, '10') AS trim_to_pages,
                      coalesce(mode, 'profile') AS mode),
           concat_ws('.', job.catalog, source_schema, source_volume) AS source,
           concat_ws('.', job.catalog, dest_schema, dest_volume) AS target,
           'file:/Volumes/' || array_to_string(list_transform(
               [job.catalog, dest_schema, dest_volume],
               lambda name: regexp_replace(replace(name, '/', '%2F'), '^\.', '%2E')), '/')
           || list_reduce(string_split(concat('/', dest_subfolder), '/'), lambda above, segment:
               CASE WHEN segment IN ('', '.') THEN above
                    WHEN segment != '..' THEN above || '/' || segment
                    WHEN above != '' THEN regexp_replace(above, '/[^/]*$', '') END) AS folder
    FROM job_settings AS job
), jobs AS (
    SELECT *,
           CASE WHEN coalesce(filled.catalog, '') = '' THEN 'catalog is missing'
                WHEN coalesce(source_schema, '') = '' THEN 'source_schema is missing'
                WHEN coalesce(source_volume, '') = '' THEN 'source_volume is missing'
                WHEN coalesce(dest_schema, '') = '' THEN 'dest_schema is missing'
                WHEN coalesce(dest_volume, '') = '' THEN 'dest_volume is missing'
                WHEN coalesce(dest_metadata_table, '') = '' THEN 'dest_metadata_table is missing'
                WHEN trim_to_pages = '' THEN 'trim_to_pages is missing'
                WHEN mode = '' THEN 'mode is missing'
                WHEN mode NOT IN ('profile', 'profile_and_trim')
                    THEN 'mode is not one of profile, profile_and_trim'
                WHEN length(trim_to_pages) > 9 OR trim_to_pages NOT SIMILAR TO '0*[1-9][0-9]*'
                    THEN 'trim_to_pages is not a whole number from 1 up'
                WHEN source NOT IN (SELECT volume FROM storage_volumes)
                    THEN 'the source volume does not exist'
                WHEN source = target THEN 'the destination volume is the source' END AS rejection
    FROM filled
), work AS (
    SELECT job_id, path, length,
           CASE WHEN mode = 'profile_and_trim' AND ends_with(lower(path), '.pdf')
                THEN folder || '/' || string_split(path, '/')[-1] END AS destination,
           mode = 'profile_and_trim'
               AND target IN (SELECT volume FROM storage_volumes WHERE read_only) AS blocked
    FROM jobs LEFT JOIN source_files ON volume = source
    WHERE rejection IS NULL
), shared AS (
    SELECT destination FROM work GROUP BY destination HAVING count(DISTINCT job_id) > 1
), counts AS (
    SELECT job_id, count(path) AS files, CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
           count(destination) - count(DISTINCT destination) AS lost_to_namesakes,
           count(DISTINCT destination) FILTER (WHERE destination IN (FROM shared)) AS contested,
           count(DISTINCT destination)
               FILTER (WHERE destination IN (SELECT path FROM source_files)) AS originals_replaced,
           bool_or(blocked) AS blocked
    FROM work
    GROUP BY job_id
)
SELECT job_id, rejection, counts.* EXCLUDE (job_id),
       CASE WHEN rejection IS NULL
            THEN mode = 'profile_and_trim' AND folder IS NULL END AS leaves_volume,
       CASE WHEN rejection IS NULL THEN 1 < count(*) FILTER (WHERE rejection IS NULL)
            OVER (PARTITION BY jobs.catalog, dest_schema, dest_metadata_table) END AS shares_table
FROM jobs LEFT JOIN counts USING (job_id)
