-- Running count of each word at each occurrence in (offset, position) order (DuckDB).
WITH lowered AS (
    -- Full Unicode lower-casing maps U+0130 to 'i' plus a combining dot (U+0307).
    SELECT log_offset, lower(replace(value, chr(304), 'i' || chr(775))) AS value FROM text_lines
), tokens AS (
    SELECT log_offset,
           CASE WHEN lower(value) = '' THEN ['']
                WHEN regexp_replace(lower(value), '[^A-Za-z0-9_]+$', '') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(regexp_replace(lower(value), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
           END AS words
    FROM lowered
), occ AS (
    SELECT log_offset, CAST(p - 1 AS INTEGER) AS position, words[p] AS word
    FROM tokens, LATERAL (SELECT unnest(range(1, len(words) + 1)) AS p)
)
SELECT log_offset, position, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY log_offset, position
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM occ
