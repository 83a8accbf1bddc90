-- Per course: records routed valid and fraud by the MD5 rule, and the fraud share (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset)
           review_id, log_partition, log_offset, ingest_ts,
           course.id AS course_id, course.title AS course_title, rating, created
    FROM review_feed
), routed AS (
    SELECT *, CASE WHEN (('0x' || substr(md5(CAST(review_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 5
                   THEN 'fraud' ELSE 'valid' END AS route
    FROM rec
)
SELECT course_id,
       CAST(count(*) FILTER (WHERE route = 'valid') AS BIGINT) AS valid_records,
       CAST(count(*) FILTER (WHERE route = 'fraud') AS BIGINT) AS fraud_records,
       count(*) FILTER (WHERE route = 'fraud') / count(*) AS fraud_share
FROM routed GROUP BY course_id
