-- First copy per review id among records at most 90 days old on arrival (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset)
           review_id, log_partition, log_offset, ingest_ts,
           course.id AS course_id, course.title AS course_title, rating, created
    FROM review_feed
), routed AS (
    SELECT *, CASE WHEN (('0x' || substr(md5(CAST(review_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 5
                   THEN 'fraud' ELSE 'valid' END AS route
    FROM rec
), admitted AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingest_ts, log_partition, log_offset) AS rn
        FROM rec
        WHERE created IS NOT NULL AND created >= TIMESTAMPTZ '1970-01-01 00:00:00+00'
          AND created + INTERVAL 90 DAY >= ingest_ts)
    WHERE rn = 1
)
SELECT review_id, log_partition, log_offset, course_id, rating, created, ingest_ts FROM admitted
