-- Valid version-1 payloads as typed rows, automated_email defaulting to true (DuckDB).
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM customer_payloads
), checked AS (
    SELECT *,
           CASE WHEN NOT (json_valid(payload) AND ltrim(payload) LIKE '{%') THEN ['unreadable']
                WHEN schema_id IS NULL OR schema_id NOT IN (1, 2, 3) THEN ['unknown_schema']
                WHEN schema_id = 1 THEN list_sort(list_filter([CASE WHEN ((NOT json_type(payload, '$.first_name') IS NOT NULL) OR (json_type(payload, '$.first_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.first_name') = 'VARCHAR', false))) THEN 'first_name' END, CASE WHEN ((NOT json_type(payload, '$.last_name') IS NOT NULL) OR (json_type(payload, '$.last_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.last_name') = 'VARCHAR', false))) THEN 'last_name' END, CASE WHEN ((NOT json_type(payload, '$.age') IS NOT NULL) OR (json_type(payload, '$.age') IS NOT NULL AND NOT coalesce(json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT'), false))) THEN 'age' END, CASE WHEN ((NOT json_type(payload, '$.height') IS NOT NULL) OR (json_type(payload, '$.height') IS NOT NULL AND NOT coalesce(json_type(payload, '$.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'height' END, CASE WHEN ((NOT json_type(payload, '$.weight') IS NOT NULL) OR (json_type(payload, '$.weight') IS NOT NULL AND NOT coalesce(json_type(payload, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'weight' END, CASE WHEN ((json_type(payload, '$.automated_email') IS NOT NULL AND NOT coalesce(json_type(payload, '$.automated_email') = 'BOOLEAN', false))) THEN 'automated_email' END], lambda x: x IS NOT NULL))
                WHEN schema_id = 2 THEN list_sort(list_filter([CASE WHEN ((NOT json_type(payload, '$.first_name') IS NOT NULL) OR (json_type(payload, '$.first_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.first_name') = 'VARCHAR', false))) THEN 'first_name' END, CASE WHEN ((NOT json_type(payload, '$.last_name') IS NOT NULL) OR (json_type(payload, '$.last_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.last_name') = 'VARCHAR', false))) THEN 'last_name' END, CASE WHEN ((NOT json_type(payload, '$.age') IS NOT NULL) OR (json_type(payload, '$.age') IS NOT NULL AND NOT coalesce(json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT'), false))) THEN 'age' END, CASE WHEN ((NOT json_type(payload, '$.height') IS NOT NULL) OR (json_type(payload, '$.height') IS NOT NULL AND NOT coalesce(json_type(payload, '$.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'height' END, CASE WHEN ((NOT json_type(payload, '$.weight') IS NOT NULL) OR (json_type(payload, '$.weight') IS NOT NULL AND NOT coalesce(json_type(payload, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'weight' END, CASE WHEN ((json_type(payload, '$.phone_number') IS NOT NULL AND NOT coalesce((json_type(payload, '$.phone_number') = 'NULL' OR json_type(payload, '$.phone_number') = 'VARCHAR'), false))) THEN 'phone_number' END, CASE WHEN ((json_type(payload, '$.email') IS NOT NULL AND NOT coalesce(json_type(payload, '$.email') = 'VARCHAR', false))) THEN 'email' END], lambda x: x IS NOT NULL))
                ELSE list_sort(list_filter([CASE WHEN ((NOT json_type(payload, '$.first_name') IS NOT NULL) OR (json_type(payload, '$.first_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.first_name') = 'VARCHAR', false))) THEN 'first_name' END, CASE WHEN ((json_type(payload, '$.middle_name') IS NOT NULL AND NOT coalesce((json_type(payload, '$.middle_name') = 'NULL' OR json_type(payload, '$.middle_name') = 'VARCHAR'), false))) THEN 'middle_name' END, CASE WHEN ((NOT json_type(payload, '$.last_name') IS NOT NULL) OR (json_type(payload, '$.last_name') IS NOT NULL AND NOT coalesce(json_type(payload, '$.last_name') = 'VARCHAR', false))) THEN 'last_name' END, CASE WHEN ((NOT json_type(payload, '$.age') IS NOT NULL) OR (json_type(payload, '$.age') IS NOT NULL AND NOT coalesce(json_type(payload, '$.age') IN ('BIGINT', 'UBIGINT'), false))) THEN 'age' END, CASE WHEN ((NOT json_type(payload, '$.height') IS NOT NULL) OR (json_type(payload, '$.height') IS NOT NULL AND NOT coalesce(json_type(payload, '$.height') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'height' END, CASE WHEN ((NOT json_type(payload, '$.weight') IS NOT NULL) OR (json_type(payload, '$.weight') IS NOT NULL AND NOT coalesce(json_type(payload, '$.weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false))) THEN 'weight' END, CASE WHEN ((json_type(payload, '$.automated_email') IS NOT NULL AND NOT coalesce(json_type(payload, '$.automated_email') = 'BOOLEAN', false))) THEN 'automated_email' END, CASE WHEN ((json_type(payload, '$.customer_emails') IS NOT NULL AND NOT coalesce((json_type(payload, '$.customer_emails') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(payload, '$.customer_emails') AS JSON[]), lambda e: json_type(e) = 'VARCHAR')), true)), false))) THEN 'customer_emails' END, CASE WHEN (NOT json_type(payload, '$.customer_address') IS NOT NULL OR (json_type(payload, '$.customer_address') IS NOT NULL AND NOT json_type(payload, '$.customer_address') = 'OBJECT')) THEN 'customer_address' END, CASE WHEN (json_type(payload, '$.customer_address') = 'OBJECT' AND ((NOT json_type(payload, '$.customer_address.address') IS NOT NULL) OR (json_type(payload, '$.customer_address.address') IS NOT NULL AND NOT coalesce(json_type(payload, '$.customer_address.address') = 'VARCHAR', false)))) THEN 'customer_address.address' END, CASE WHEN (json_type(payload, '$.customer_address') = 'OBJECT' AND ((NOT json_type(payload, '$.customer_address.city') IS NOT NULL) OR (json_type(payload, '$.customer_address.city') IS NOT NULL AND NOT coalesce(json_type(payload, '$.customer_address.city') = 'VARCHAR', false)))) THEN 'customer_address.city' END, CASE WHEN (json_type(payload, '$.customer_address') = 'OBJECT' AND ((NOT json_type(payload, '$.customer_address.postcode') IS NOT NULL) OR (json_type(payload, '$.customer_address.postcode') IS NOT NULL AND NOT coalesce((json_type(payload, '$.customer_address.postcode') = 'VARCHAR' OR json_type(payload, '$.customer_address.postcode') IN ('BIGINT', 'UBIGINT')), false)))) THEN 'customer_address.postcode' END, CASE WHEN (json_type(payload, '$.customer_address') = 'OBJECT' AND ((NOT json_type(payload, '$.customer_address.type') IS NOT NULL) OR (json_type(payload, '$.customer_address.type') IS NOT NULL AND NOT coalesce((json_type(payload, '$.customer_address.type') = 'VARCHAR' AND json_extract_string(payload, '$.customer_address.type') IN ('PO BOX', 'RESIDENTIAL', 'ENTERPRISE')), false)))) THEN 'customer_address.type' END, CASE WHEN ((NOT json_type(payload, '$.signup_ts') IS NOT NULL) OR (json_type(payload, '$.signup_ts') IS NOT NULL AND NOT coalesce(json_type(payload, '$.signup_ts') IN ('BIGINT', 'UBIGINT'), false))) THEN 'signup_ts' END], lambda x: x IS NOT NULL)) END AS errors
    FROM rec
)
SELECT log_partition, log_offset, json_extract_string(payload, '$.first_name') AS first_name, json_extract_string(payload, '$.last_name') AS last_name,
       CAST(json_extract(payload, '$.age') AS INTEGER) AS age,
       CAST(json_extract(payload, '$.height') AS FLOAT) AS height, CAST(json_extract(payload, '$.weight') AS FLOAT) AS weight,
       coalesce(CAST(json_extract(payload, '$.automated_email') AS BOOLEAN), true) AS automated_email
FROM checked WHERE schema_id = 1 AND len(errors) = 0
