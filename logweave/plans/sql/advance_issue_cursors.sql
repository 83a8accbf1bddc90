-- Each repository's cursor: the later of its prior cursor and the newest readable update (DuckDB).
WITH pages AS (SELECT DISTINCT ON (owner, repository, page, fetched_at) * FROM issue_pages
), arr AS (
    SELECT *, CAST(body AS JSON[]) AS items FROM pages WHERE json_valid(body) AND json_type(body) = 'ARRAY'
), elems AS (
    SELECT owner, repository, page, fetched_at, i AS pos, items[i] AS e
    FROM arr, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i)
), typed AS (
    SELECT owner, repository, page, fetched_at, pos,
           CAST(json_extract(e, '$.number') AS INTEGER) AS number,
           json_extract_string(e, '$.url') AS url, json_extract_string(e, '$.title') AS title,
           json_extract_string(e, '$.state') AS state,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.created_at'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)')
                THEN TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
           CASE WHEN regexp_full_match(json_extract_string(e, '$.updated_at'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)')
                THEN TRY_CAST(json_extract_string(e, '$.updated_at') AS TIMESTAMPTZ) END AS updated_at,
           CAST(json_extract(e, '$.user.id') AS BIGINT) AS user_id,
           json_extract_string(e, '$.user.login') AS user_login, json_extract_string(e, '$.user.url') AS user_url,
           coalesce(json_type(e, '$.pull_request') = 'OBJECT', false) AS is_pull_request,
           CASE WHEN json_type(e, '$.pull_request') = 'OBJECT' THEN json_extract_string(e, '$.pull_request.url') END AS pr_url,
           CASE WHEN json_type(e, '$.pull_request') = 'OBJECT' THEN json_extract_string(e, '$.pull_request.html_url') END AS pr_html_url,
           json_type(e, '$.user') = 'OBJECT' AS has_user
    FROM elems
), readable AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY owner, repository, number, updated_at
                                     ORDER BY fetched_at DESC, page DESC, pos DESC) AS rn
        FROM typed WHERE has_user AND created_at IS NOT NULL AND updated_at IS NOT NULL)
    WHERE rn = 1
), prior AS (
    SELECT owner, repository, max(updated_at) AS cursor FROM readable
    WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' GROUP BY owner, repository
), seen AS (SELECT owner, repository, max(updated_at) AS latest FROM readable GROUP BY owner, repository)
SELECT owner, repository, greatest(p.cursor, s.latest) AS cursor
FROM prior p FULL JOIN seen s USING (owner, repository)
