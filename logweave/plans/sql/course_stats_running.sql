-- A course's all-time statistics right after each valid record (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset)
           review_id, log_partition, log_offset, ingest_ts,
           course.id AS course_id, course.title AS course_title, rating, created
    FROM review_feed
), routed AS (
    SELECT *, CASE WHEN (('0x' || substr(md5(CAST(review_id AS VARCHAR)), 1, 8))::UBIGINT % 100) < 5
                   THEN 'fraud' ELSE 'valid' END AS route
    FROM rec
), valid AS (SELECT * FROM routed WHERE route = 'valid')
SELECT review_id, log_partition, log_offset, course_id,
       last_value(course_title) OVER w AS course_title,
       sum(CAST(trim(rating) AS DOUBLE)) OVER w / count(*) OVER w AS average_rating,
       CAST(count(*) OVER w AS BIGINT) AS count_reviews,
       CAST(count(*) FILTER (WHERE rating = '5.0') OVER w AS BIGINT) AS count_five_stars,
       CAST(count(*) FILTER (WHERE rating IN ('4.0', '4.5')) OVER w AS BIGINT) AS count_four_stars,
       CAST(count(*) FILTER (WHERE rating IN ('3.0', '3.5')) OVER w AS BIGINT) AS count_three_stars,
       CAST(count(*) FILTER (WHERE rating IN ('2.0', '2.5')) OVER w AS BIGINT) AS count_two_stars,
       CAST(count(*) FILTER (WHERE rating IN ('1.0', '1.5')) OVER w AS BIGINT) AS count_one_star,
       CAST(count(*) FILTER (WHERE rating = '0.5') OVER w AS BIGINT) AS count_zero_star,
       greatest(max(created) OVER w, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_review_time,
       sum(CAST(trim(rating) AS DOUBLE)) OVER w AS sum_rating
FROM valid
WINDOW w AS (PARTITION BY course_id ORDER BY ingest_ts, log_partition, log_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
