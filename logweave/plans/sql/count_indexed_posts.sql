-- Distinct id_str values among readable posts (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
)
SELECT CAST(count(DISTINCT json_extract_string(obj, '$.id_str')) AS BIGINT) AS documents FROM rec
WHERE obj IS NOT NULL
