-- All-time and current-window statistics over valid records, tagged by scope (DuckDB).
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
), scoped AS (
    SELECT 'all_time' AS scope, * FROM timed WHERE route = 'valid'
    UNION ALL
    SELECT 'recent' AS scope, * FROM timed WHERE route = 'valid'
      AND event_time >= TIMESTAMPTZ '2024-01-16 00:00:00+00' AND event_time < TIMESTAMPTZ '2024-04-16 00:00:00+00'
), last_title AS (
    SELECT scope, course_id, course_title FROM (
        SELECT scope, course_id, course_title, row_number() OVER (PARTITION BY scope, course_id
               ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) AS rn FROM scoped) WHERE rn = 1
)
SELECT s.scope, s.course_id, t.course_title, sum(CAST(trim(rating) AS DOUBLE)) / count(*) AS average_rating,
       CAST(count(*) AS BIGINT) AS count_reviews,
       CAST(count(*) FILTER (WHERE rating = '5.0') AS BIGINT) AS count_five_stars,
       CAST(count(*) FILTER (WHERE rating IN ('4.0', '4.5')) AS BIGINT) AS count_four_stars,
       CAST(count(*) FILTER (WHERE rating IN ('3.0', '3.5')) AS BIGINT) AS count_three_stars,
       CAST(count(*) FILTER (WHERE rating IN ('2.0', '2.5')) AS BIGINT) AS count_two_stars,
       CAST(count(*) FILTER (WHERE rating IN ('1.0', '1.5')) AS BIGINT) AS count_one_star,
       CAST(count(*) FILTER (WHERE rating = '0.5') AS BIGINT) AS count_zero_star,
       greatest(max(created), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_review_time,
       sum(CAST(trim(rating) AS DOUBLE)) AS sum_rating
FROM scoped s JOIN last_title t USING (scope, course_id)
GROUP BY s.scope, s.course_id, t.course_title
