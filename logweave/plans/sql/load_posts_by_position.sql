-- Whitelisted status fields per feed position (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
)
SELECT log_partition, log_offset, CAST(json_extract(obj, '$.id') AS BIGINT) AS id,
       json_extract_string(obj, '$.created_at') AS created_at, json_extract_string(obj, '$.text') AS text,
       json_extract_string(obj, '$.lang') AS lang,
       CASE json_type(obj, '$.is_retweet') WHEN 'BOOLEAN' THEN CAST(json_extract(obj, '$.is_retweet') AS BOOLEAN) END AS is_retweet
FROM rec WHERE obj IS NOT NULL AND json_type(obj, '$.id') IN ('UBIGINT', 'BIGINT')
