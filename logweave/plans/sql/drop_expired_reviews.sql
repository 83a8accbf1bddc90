-- Review records created at or after as_of minus 91 days (DuckDB).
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
SELECT log_partition, log_offset, review_id, created FROM rec
WHERE created >= TIMESTAMPTZ '2024-01-15 12:00:00+00'
