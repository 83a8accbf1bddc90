-- Per writer schema id: records a candidate schema (v2 plus loyalty_points) can and cannot read (DuckDB).
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM customer_payloads
), checked AS (
    SELECT schema_id, CASE WHEN (json_valid(payload) AND ltrim(payload) LIKE '{%') THEN len(list_sort(list_filter([CASE WHEN ((NOT json_type(payload, '$.first_name') IS NOT NULL) OR (json_type(payload, '$.first_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.first_name') = 'VARCHAR', false))) THEN 'first_name' END, CASE WHEN ((NOT json_type(payload, '$.last_name') IS NOT NULL) OR (json_type(payload, '$.last_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.last_name') = 'VARCHAR', false))) THEN 'last_name' END, CASE WHEN ((NOT json_type(payload, '$.age') IS NOT NULL) OR (json_type(payload, '$.age') IS NOT NULL AND NOT coalesce(json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT'), false))) THEN 'age' END, CASE WHEN ((NOT json_type(payload, '$.height') IS NOT NULL) OR (json_type(payload, '$.height') IS NOT NULL AND NOT coalesce(json_type(payload, '$.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'height' END, CASE WHEN ((NOT json_type(payload, '$.weight') IS NOT NULL) OR (json_type(payload, '$.weight') IS NOT NULL AND NOT coalesce(json_type(payload, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'weight' END, CASE WHEN ((json_type(payload, '$.phone_number') IS NOT NULL AND NOT coalesce((json_type(payload, '$.phone_number') = 'NULL' OR json_type(payload, '$.phone_number') = 'VARCHAR'), false))) THEN 'phone_number' END, CASE WHEN ((json_type(payload, '$.email') IS NOT NULL AND NOT coalesce(json_type(payload, '$.email') = 'VARCHAR', false))) THEN 'email' END, CASE WHEN ((json_type(payload, '$.loyalty_points') IS NOT NULL AND NOT coalesce(json_type(payload, '$.loyalty_points') IN ('BIGINT', 'UBIGINT'), false))) THEN 'loyalty_points' END], lambda x: x IS NOT NULL))) = 0 ELSE false END AS readable FROM rec
)
SELECT schema_id, CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE readable) AS BIGINT) AS readable,
       CAST(count(*) FILTER (WHERE NOT readable) AS BIGINT) AS unreadable
FROM checked GROUP BY schema_id
