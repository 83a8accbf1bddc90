-- Each profile with the change that began it and the next one of its user (DuckDB).
SELECT user_key, valid_from_seq, valid_to_seq, valid_from, valid_to, profile FROM (
    SELECT user_key, seq AS valid_from_seq, lead(seq) OVER w AS valid_to_seq, ingest_ts AS valid_from,
           lead(ingest_ts) OVER w AS valid_to, value AS profile
    FROM profile_changes WINDOW w AS (PARTITION BY user_key ORDER BY seq))
WHERE profile IS NOT NULL
