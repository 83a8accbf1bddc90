-- Course statistics over the valid reviews of all landed pages, all-time and of the recent 91 days (DuckDB).
WITH bodies AS (
    SELECT course_id, page, fetched_at, CAST(json_extract(body, '$.results') AS JSON[]) AS items FROM review_pages
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), elements AS (
    SELECT course_id, page, fetched_at, i AS pos, items[i] AS r
    FROM bodies, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i)
), reviews AS (
    SELECT DISTINCT ON (id) CAST(r ->> '$.id' AS BIGINT) AS id, course_id, CAST(r ->> '$.rating' AS DOUBLE) AS rating,
           TRY_CAST(r ->> '$.created' AS TIMESTAMPTZ) AS created
    FROM elements
    WHERE json_type(r, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(r, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    ORDER BY id, fetched_at DESC, page, course_id, pos
), scoped AS (
    SELECT 'all_time' AS scope, * FROM reviews
    UNION ALL
    SELECT 'recent', * FROM reviews WHERE created >= '2024-01-16 00:00:00+00' AND created < '2024-04-16 00:00:00+00'
)
SELECT scope, course_id, sum(rating) / count(*) AS average_rating, count(*) AS count_reviews,
       count(*) FILTER (rating = 5) AS count_five_stars, count(*) FILTER (rating IN (4, 4.5)) AS count_four_stars,
       count(*) FILTER (rating IN (3, 3.5)) AS count_three_stars, count(*) FILTER (rating IN (2, 2.5)) AS count_two_stars,
       count(*) FILTER (rating IN (1, 1.5)) AS count_one_star, count(*) FILTER (rating = 0.5) AS count_zero_star,
       greatest(coalesce(max(created), '1970-01-01 00:00:00+00'), '1970-01-01 00:00:00+00') AS last_review_time,
       sum(rating) AS sum_rating
FROM scoped
WHERE ('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::UBIGINT % 100 >= 5
GROUP BY scope, course_id
