-- Typed reviews from the latest fetch of each page; a repeated id keeps the latest fetch, then lower page (DuckDB).
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY course_id, page ORDER BY fetched_at DESC) AS rn FROM review_pages)
    WHERE rn = 1
), ok AS (
    SELECT *, CAST(json_extract(body, '$.results') AS JSON[]) AS items FROM latest
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
), elems AS (
    SELECT course_id, page, fetched_at, i AS pos, items[i] AS r
    FROM ok, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i)
), typed AS (
    SELECT CAST(json_extract(r, '$.id') AS BIGINT) AS review_id, course_id, page, fetched_at, pos,
           json_extract_string(r, '$.title') AS title, json_extract_string(r, '$.content') AS content,
           printf('%.1f', CAST(json_extract(r, '$.rating') AS DOUBLE)) AS rating,
           CASE WHEN regexp_full_match(json_extract_string(r, '$.created'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)')
                THEN TRY_CAST(json_extract_string(r, '$.created') AS TIMESTAMPTZ) END AS created,
           CASE WHEN regexp_full_match(json_extract_string(r, '$.modified'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)')
                THEN TRY_CAST(json_extract_string(r, '$.modified') AS TIMESTAMPTZ) END AS modified,
           json_extract_string(r, '$.user.name') AS user_name,
           json_extract_string(r, '$.user.display_name') AS user_display_name
    FROM elems
)
SELECT review_id, course_id, page, title, content, rating, created, modified, user_name, user_display_name FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY fetched_at DESC, page ASC, pos ASC) AS rn FROM typed)
WHERE rn = 1
