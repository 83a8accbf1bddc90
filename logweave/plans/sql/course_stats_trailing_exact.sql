-- Trailing 90-day statistics at as_of over admitted reviews (DuckDB).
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
), flagged AS (
    SELECT *, created + INTERVAL 90 DAY >= TIMESTAMPTZ '2024-04-15 12:00:00+00' AS live FROM admitted
), last_title AS (
    SELECT course_id, course_title FROM (
        SELECT course_id, course_title, row_number() OVER (PARTITION BY course_id
               ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) AS rn FROM flagged) WHERE rn = 1
)
SELECT f.course_id, t.course_title,
       CASE WHEN count(*) FILTER (WHERE live) > 0
            THEN sum(CAST(trim(rating) AS DOUBLE)) FILTER (WHERE live) / count(*) FILTER (WHERE live) END AS average_rating,
       CAST(count(*) FILTER (WHERE live) AS BIGINT) AS count_reviews,
       CAST(count(*) FILTER (WHERE live AND rating = '5.0') AS BIGINT) AS count_five_stars,
       CAST(count(*) FILTER (WHERE live AND rating IN ('4.0', '4.5')) AS BIGINT) AS count_four_stars,
       CAST(count(*) FILTER (WHERE live AND rating IN ('3.0', '3.5')) AS BIGINT) AS count_three_stars,
       CAST(count(*) FILTER (WHERE live AND rating IN ('2.0', '2.5')) AS BIGINT) AS count_two_stars,
       CAST(count(*) FILTER (WHERE live AND rating IN ('1.0', '1.5')) AS BIGINT) AS count_one_star,
       CAST(count(*) FILTER (WHERE live AND rating = '0.5') AS BIGINT) AS count_zero_star,
       max(created) AS last_review_time,
       coalesce(sum(CAST(trim(rating) AS DOUBLE)) FILTER (WHERE live), 0.0) AS sum_rating
FROM flagged f JOIN last_title t USING (course_id)
GROUP BY f.course_id, t.course_title
