-- Latest fetch of each review page whose body is not an object with a results array (DuckDB).
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY course_id, page ORDER BY fetched_at DESC) AS rn FROM review_pages)
    WHERE rn = 1
)
SELECT course_id, page, fetched_at,
       CASE WHEN NOT json_valid(body) THEN 'unreadable_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_an_object'
            ELSE 'no_results_array' END AS reason
FROM latest
WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
