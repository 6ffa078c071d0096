WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS worded_lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (SELECT * FROM windows WHERE content IS NOT NULL
                QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT *, trim(regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]+', ' ', 'g'),
                                  '[0-9]+', '0', 'g'), ' ') AS normal
    FROM (SELECT doc_id, source, md5(lower(body)) AS document,
                 unnest(string_split(body, chr(10))) AS line,
                 generate_subscripts(string_split(body, chr(10)), 1) AS number FROM texts)
), over_limit AS (
    SELECT document, number FROM lines
    QUALIFY length(normal) >= 10
        AND count(DISTINCT document) OVER (PARTITION BY source, normal)
            > least(greatest(0.02 * count(DISTINCT document) OVER (PARTITION BY source), 5), 10000)
), boilerplate AS (
    SELECT doc_id, count(*) AS lines, sum(length(line))::BIGINT AS chars
    FROM lines SEMI JOIN over_limit USING (document, number)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
           len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(lines, 0) AS n_boilerplate_lines,
           coalesce(chars, 0) AS boilerplate_chars,
           2 * coalesce(chars, 0) > length(body) AS depleted
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN boilerplate USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND NOT depleted AS kept,
       n_boilerplate_lines, boilerplate_chars, depleted
FROM measured
