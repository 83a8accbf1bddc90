-- Last change per user as stored, deletions included (DuckDB).
SELECT seq, user_key, value, ingest_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) AS rn FROM profile_changes)
WHERE rn = 1
