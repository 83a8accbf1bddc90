-- The 5 lowest offsets of partition 0 at or after offset 15 (DuckDB).
SELECT log_offset, key, value FROM (SELECT DISTINCT ON (log_partition, log_offset) * FROM txn_log)
WHERE log_partition = 0 AND log_offset >= 15 ORDER BY log_offset LIMIT 5
