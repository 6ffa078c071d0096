-- Each copy's original, found by descending from the originals. Unreached copies are circular.
WITH RECURSIVE parents AS (
    SELECT regexp_replace(trimmed_path, '^file:', '') AS copy_path,
           regexp_replace(path, '^file:', '') AS parent, total_pages
    FROM profile_history
    WHERE trimmed AND copy_path <> parent
    QUALIFY row_number() OVER (
        PARTITION BY copy_path ORDER BY appended_at DESC, job_id DESC, id DESC) = 1
), descendants AS (
    SELECT copy_path, parent AS origin_path, 1 AS depth, total_pages AS origin_pages
    FROM parents
    WHERE parent NOT IN (SELECT copy_path FROM parents)
    UNION ALL
    SELECT parents.copy_path, origin_path, depth + 1, origin_pages
    FROM descendants JOIN parents ON parents.parent = descendants.copy_path
)
SELECT copy_path, origin_path, depth, origin_pages, depth IS NULL AS cyclic
FROM parents LEFT JOIN descendants USING (copy_path)
