-- Event time of each review record, carrying the last usable created time forward (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset)
           review_id, log_partition, log_offset, ingest_ts,
           course.id AS course_id, course.title AS course_title, rating, created
    FROM review_feed
), routed AS (
    SELECT *, CASE WHEN (('0x' || substr(md5(CAST(review_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 5
                   THEN 'fraud' ELSE 'valid' END AS route
    FROM rec
), timed AS (
    SELECT *, coalesce(last_value(CASE WHEN created >= TIMESTAMPTZ '1970-01-01 00:00:00+00' THEN created END IGNORE NULLS)
                           OVER (PARTITION BY log_partition ORDER BY log_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                       TIMESTAMPTZ '2024-04-15 12:00:00+00') AS event_time
    FROM routed
)
SELECT log_partition, log_offset, review_id, event_time FROM timed
