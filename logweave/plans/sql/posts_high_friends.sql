-- Statuses whose author follows more than 500 accounts (DuckDB).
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
SELECT id, CASE WHEN json_type(obj, '$.user.friends_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.user.friends_count') AS BIGINT)
                WHEN json_type(obj, '$.user.friends_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.user.friends_count')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.user.friends_count')) AS BIGINT) END AS friends_count FROM latest
WHERE json_type(obj, '$.user') = 'OBJECT' AND CASE WHEN json_type(obj, '$.user.friends_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.user.friends_count') AS BIGINT)
                WHEN json_type(obj, '$.user.friends_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.user.friends_count')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.user.friends_count')) AS BIGINT) END > 500
