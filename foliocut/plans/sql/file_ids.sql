-- The id and the path parts of every noticed file version.
SELECT notice_id,
       md5(concat_ws('|', CAST(make_timestamp(epoch_us(modification_time)) AS VARCHAR), path))
           AS id,
       regexp_replace(path, '^file:', '') AS plain_path,
       string_split(plain_path, '/')[-1] AS base_name,
       coalesce(ends_with(lower(path), '.pdf'), false) AS is_pdf
FROM file_notices
