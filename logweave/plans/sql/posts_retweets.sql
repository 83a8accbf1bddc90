-- Statuses that are retweets (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
), status AS (
    SELECT * FROM rec WHERE obj IS NOT NULL AND json_type(obj, '$.id') IN ('UBIGINT', 'BIGINT')
), latest AS (
    SELECT CAST(json_extract(obj, '$.id') AS BIGINT) AS id, * FROM (
        SELECT *, row_number() OVER (PARTITION BY CAST(json_extract(obj, '$.id') AS BIGINT)
                                     ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) AS rn
        FROM status) WHERE rn = 1
)
SELECT id, json_extract_string(obj, '$.text') AS text FROM latest
WHERE json_type(obj, '$.is_retweet') = 'BOOLEAN' AND CAST(json_extract(obj, '$.is_retweet') AS BOOLEAN)
