-- Transaction records that cannot be counted, with the first reason that applies (DuckDB).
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
), reasons AS (
    SELECT log_partition, log_offset, key, value,
           CASE WHEN key IS NULL THEN 'null_key' WHEN obj IS NULL THEN 'unreadable_json'
                WHEN amount IS NULL THEN 'bad_amount' WHEN time IS NULL THEN 'bad_time' END AS reason
    FROM typed
)
SELECT * FROM reasons WHERE reason IS NOT NULL
