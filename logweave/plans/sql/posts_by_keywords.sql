-- Statuses whose text has programming, java or scala as a whole word, any case (DuckDB).
WITH rec AS (
    SELECT DISTINCT ON (log_partition, log_offset) *,
           CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj
    FROM post_feed
), status AS (
    SELECT * FROM rec WHERE obj IS NOT NULL AND json_type(obj, '$.id') IN ('UBIGINT', 'BIGINT')
), latest AS (
    SELECT CAST(json_extract(obj, '$.id') AS BIGINT) AS id, * FROM (
        SELECT *, row_number() OVER (PARTITION BY CAST(json_extract(obj, '$.id') AS BIGINT)
                                     ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) AS rn
        FROM status) WHERE rn = 1
), terms AS (
    SELECT id, json_extract_string(obj, '$.lang') AS lang,
           list_sort(list_distinct(list_filter(regexp_split_to_array(lower(json_extract_string(obj, '$.text')), '[^\pL\p{Nd}]+'),
                                               lambda t: t IN ('programming', 'java', 'scala')))) AS matched_terms
    FROM latest
)
SELECT id, lang, matched_terms FROM terms WHERE len(matched_terms) > 0
