-- Unreadable issue bodies and unreadable issues with their reasons (DuckDB).
WITH pages AS (SELECT DISTINCT ON (owner, repository, page, fetched_at) * FROM issue_pages
), bodies AS (
    SELECT owner, repository, page, fetched_at, CAST(NULL AS INTEGER) AS pos,
           CASE WHEN NOT json_valid(body) THEN 'unreadable_json' ELSE 'not_an_array' END AS reason
    FROM pages WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'
), arr AS (
    SELECT *, CAST(body AS JSON[]) AS items FROM pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), elems AS (
    SELECT owner, repository, page, fetched_at, i - 1 AS pos, items[i] AS e
    FROM arr, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i)
), checked AS (
    SELECT owner, repository, page, fetched_at, CAST(pos AS INTEGER) AS pos,
           CASE WHEN coalesce(json_type(e, '$.user') = 'OBJECT', false) = false THEN 'missing_user'
                WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$.created_at'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)'), false)
                  OR NOT coalesce(regexp_full_match(json_extract_string(e, '$.updated_at'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)'), false)
                  OR TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) IS NULL
                  OR TRY_CAST(json_extract_string(e, '$.updated_at') AS TIMESTAMPTZ) IS NULL
                THEN 'bad_time' END AS reason
    FROM elems
)
SELECT * FROM bodies
UNION ALL
SELECT * FROM checked WHERE reason IS NOT NULL
