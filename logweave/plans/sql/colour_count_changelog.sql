-- Every update of per-colour user counts, minus one for the old colour then plus one for the new (DuckDB).
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM choice_lines
), kept AS (
    SELECT *, lower(string_split(value, ',')[1]) AS user, lower(string_split(value, ',')[2]) AS colour
    FROM rec
    WHERE contains(value, ',') AND lower(string_split(value, ',')[2]) IN ('red', 'green', 'blue')
), prev AS (
    SELECT *, lag(colour) OVER (PARTITION BY user ORDER BY ingest_ts, log_partition, log_offset) AS old_colour FROM kept
), updates AS (
    SELECT ingest_ts, log_partition, log_offset, 0 AS sub, old_colour AS colour, -1 AS d FROM prev WHERE old_colour IS NOT NULL
    UNION ALL
    SELECT ingest_ts, log_partition, log_offset, 1 AS sub, colour, 1 AS d FROM prev
)
SELECT CAST(row_number() OVER (ORDER BY ingest_ts, log_partition, log_offset, sub) AS BIGINT) AS seq,
       colour,
       CAST(sum(d) OVER (PARTITION BY colour ORDER BY ingest_ts, log_partition, log_offset, sub
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS users
FROM updates
