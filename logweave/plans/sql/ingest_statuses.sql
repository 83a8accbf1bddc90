-- Typed statuses, one per id from its last record in log order (DuckDB).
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
SELECT id, json_extract_string(obj, '$.id_str') AS id_str,
       try_strptime(json_extract_string(obj, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AS created_at,
       json_extract_string(obj, '$.text') AS text, json_extract_string(obj, '$.lang') AS lang,
       CASE json_type(obj, '$.is_retweet') WHEN 'BOOLEAN' THEN CAST(json_extract(obj, '$.is_retweet') AS BOOLEAN) END AS is_retweet,
       CASE WHEN json_type(obj, '$.user.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.user.id') AS BIGINT)
                WHEN json_type(obj, '$.user.id') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.user.id')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.user.id')) AS BIGINT) END AS user_id,
       CASE WHEN json_type(obj, '$.user.followers_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.user.followers_count') AS BIGINT)
                WHEN json_type(obj, '$.user.followers_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.user.followers_count')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.user.followers_count')) AS BIGINT) END AS followers_count,
       CASE WHEN json_type(obj, '$.user.friends_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.user.friends_count') AS BIGINT)
                WHEN json_type(obj, '$.user.friends_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.user.friends_count')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.user.friends_count')) AS BIGINT) END AS friends_count
FROM latest
