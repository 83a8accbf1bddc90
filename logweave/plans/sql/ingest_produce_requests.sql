-- One row per record of each readable produce-request body, value decoded to text (DuckDB).
WITH ok AS (
    SELECT request_id, regexp_extract(content_type, '\.(binary|json|avro)\.', 1) AS format,
           CAST(json_extract(body, '$.records') AS JSON[]) AS items
    FROM produce_requests
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.records') = 'ARRAY'
), elems AS (
    SELECT request_id, format, i - 1 AS position, items[i] AS r
    FROM ok, LATERAL (SELECT unnest(range(1, len(items) + 1)) AS i)
)
SELECT request_id, CAST(position AS INTEGER) AS position, format,
       CAST(json_extract(r, '$.partition') AS INTEGER) AS partition,
       CASE WHEN format = 'binary' THEN decode(from_base64(json_extract_string(r, '$.key')))
            ELSE json_extract_string(r, '$.key') END AS key,
       CASE WHEN format = 'binary' THEN decode(from_base64(json_extract_string(r, '$.value')))
            WHEN format = 'avro' THEN regexp_replace(CAST(json_extract(r, '$.value') AS VARCHAR),
                 '\{\s*"(?:null|boolean|int|long|float|double|bytes|string)"\s*:\s*("(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|true|false|null)\s*\}', '\1', 'g')
            ELSE CAST(json_extract(r, '$.value') AS VARCHAR) END AS value_text
FROM elems
