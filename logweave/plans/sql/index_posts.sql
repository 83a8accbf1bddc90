-- One document per id_str with the value of its last record (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
)
SELECT doc_id, source FROM (
    SELECT json_extract_string(obj, '$.id_str') AS doc_id, value AS source,
           row_number() OVER (PARTITION BY json_extract_string(obj, '$.id_str')
                              ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) AS rn
    FROM rec WHERE obj IS NOT NULL AND json_extract_string(obj, '$.id_str') IS NOT NULL)
WHERE rn = 1
