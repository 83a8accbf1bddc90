-- Posts and authors of each hashtag by UTC day, from the last record of posts that were not deleted (DuckDB).
WITH entries AS (
    SELECT *, json_extract_string(obj, '$.StatusId') AS notice, json_extract_string(obj, '$.id_str') AS doc_id
    FROM (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj FROM post_feed)
), posts AS (
    SELECT DISTINCT ON (doc_id) obj, doc_id FROM entries
    WHERE notice IS NULL AND doc_id IS NOT NULL AND doc_id NOT IN (SELECT notice FROM entries WHERE notice IS NOT NULL)
    ORDER BY doc_id, ingest_ts DESC, log_partition DESC, log_offset DESC
), tags AS (
    SELECT doc_id, json_extract_string(obj, '$.user.id') AS author,
           TRY_STRPTIME(json_extract_string(obj, '$.created_at'), '%a %b %d %H:%M:%S %z %Y') AT TIME ZONE 'UTC' AS written,
           lower(unnest(CAST(json_extract(obj, '$.entities.hashtags') AS VARCHAR[]))) AS hashtag
    FROM posts
)
SELECT CAST(written AS DATE) AS day, hashtag, count(DISTINCT doc_id) AS posts, count(DISTINCT author) AS authors
FROM tags WHERE written IS NOT NULL AND hashtag != '' GROUP BY ALL
