-- Notices and bytes per volume and UTC hour.
SELECT volume, to_timestamp(floor(epoch_us(noticed_at) / 3600000000) * 3600) AS hour_start,
       count(*) AS notices, count(*) FILTER (WHERE ends_with(lower(path), '.pdf')) AS pdf_notices,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (
           WHERE epoch_us(noticed_at) - epoch_us(modification_time) > 168 * 3600000000) AS backdated
FROM (SELECT DISTINCT * FROM file_notices)
GROUP BY volume, hour_start
