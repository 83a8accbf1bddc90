-- Posts by id_str with the value of their last record; posts with a deletion notice are left out (DuckDB).
WITH rec AS (
    SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj FROM post_feed
), entries AS (
    SELECT *, json_extract_string(obj, '$.StatusId') AS notice, json_extract_string(obj, '$.id_str') AS doc_id FROM rec
)
SELECT DISTINCT ON (doc_id) doc_id, value AS source
FROM entries
WHERE notice IS NULL AND doc_id IS NOT NULL
  AND doc_id NOT IN (SELECT notice FROM entries WHERE notice IS NOT NULL)
ORDER BY doc_id, ingest_ts DESC, log_partition DESC, log_offset DESC
