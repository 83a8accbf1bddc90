-- Purchases of users with a current profile, with that profile (DuckDB).
WITH purchase AS (SELECT DISTINCT ON (seq) seq, user_key, value AS purchase FROM purchases
), profile AS (
    SELECT user_key, value AS profile FROM (
        SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY seq DESC) AS rn FROM profile_changes)
    WHERE rn = 1 AND value IS NOT NULL
)
SELECT seq, user_key, purchase, profile, 'Purchase= ' || purchase || ', UserInfo=[' || profile || ']' AS enriched
FROM purchase JOIN profile USING (user_key)
