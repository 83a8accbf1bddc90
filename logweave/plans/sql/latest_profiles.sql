-- Current profile per user, deleted users removed (DuckDB).
SELECT user_key, value, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) AS rn FROM profile_changes)
WHERE rn = 1 AND value IS NOT NULL
