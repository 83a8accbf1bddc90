-- Per account: counted transactions, sum of amounts, latest time (DuckDB).
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM txn_log
), parsed AS (
    SELECT *, CASE WHEN json_valid(value) AND ltrim(value) LIKE '{%' THEN value END AS obj FROM rec
), typed AS (
    SELECT *,
           CASE WHEN json_type(obj, '$.amount') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(obj, '$.amount') AS BIGINT)
                WHEN json_type(obj, '$.amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(obj, '$.amount')), '-?[0-9]+')
                THEN CAST(trim(json_extract_string(obj, '$.amount')) AS BIGINT) END AS amount,
           CASE WHEN json_type(obj, '$.time') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(obj, '$.time'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)')
                THEN TRY_CAST(json_extract_string(obj, '$.time') AS TIMESTAMPTZ) END AS time
    FROM parsed
), good AS (SELECT * FROM typed WHERE key IS NOT NULL AND obj IS NOT NULL AND amount IS NOT NULL AND time IS NOT NULL)
SELECT key, CAST(count(*) AS BIGINT) AS count, CAST(sum(amount) AS BIGINT) AS balance,
       greatest(max(time), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS time
FROM good GROUP BY key
