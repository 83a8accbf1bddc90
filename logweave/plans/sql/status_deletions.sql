-- Deletion notices of the post feed (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
)
SELECT log_partition, log_offset,
       CAST(json_extract(obj, '$.StatusId') AS BIGINT) AS status_id, CAST(json_extract(obj, '$.UserId') AS BIGINT) AS user_id
FROM rec
WHERE obj IS NOT NULL AND json_type(obj, '$.id') NOT IN ('UBIGINT', 'BIGINT') IS NOT FALSE
  AND json_type(obj, '$.StatusId') IS NOT NULL
