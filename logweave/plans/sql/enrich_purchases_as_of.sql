-- Each purchase with the profile as of its arrival (last earlier change of the key) (DuckDB).
WITH purchase AS (SELECT DISTINCT ON (seq) seq, user_key, value AS purchase FROM purchases)
SELECT p.seq, p.user_key, p.purchase, c.value AS profile, c.value IS NOT NULL AS matched
FROM purchase p ASOF LEFT JOIN profile_changes c ON p.user_key = c.user_key AND p.seq > c.seq
