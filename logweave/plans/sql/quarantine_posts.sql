-- Every record: ok when it has an id_str, else the reason it cannot be indexed (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
)
SELECT log_partition, log_offset,
       CASE WHEN obj IS NOT NULL AND json_extract_string(obj, '$.id_str') IS NOT NULL THEN 'ok' ELSE 'quarantined' END AS status,
       CASE WHEN obj IS NULL THEN 'malformed_json'
            WHEN json_extract_string(obj, '$.id_str') IS NULL THEN 'missing_id_str' END AS reason
FROM rec
