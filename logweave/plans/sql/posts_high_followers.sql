-- Records whose author has more than 10,000 followers (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
)
SELECT log_partition, log_offset, value FROM rec
WHERE coalesce(CASE WHEN json_type(obj, '$.user.followers_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.user.followers_count') AS BIGINT)
                WHEN json_type(obj, '$.user.followers_count') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.user.followers_count')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.user.followers_count')) AS BIGINT) END, 0) > 10000
