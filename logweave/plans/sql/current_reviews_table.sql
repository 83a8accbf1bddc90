-- Each review as its last record in log order has it (DuckDB).
SELECT DISTINCT ON (review_id) review_id, log_partition, log_offset, ingest_ts, course.id AS course_id, title,
       content, rating, created, modified
FROM review_feed
ORDER BY review_id, ingest_ts DESC, log_partition DESC, log_offset DESC
