-- Users whose latest kept choice is each colour, zero kept (DuckDB).
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM choice_lines
), kept AS (
    SELECT *, lower(string_split(value, ',')[1]) AS user, lower(string_split(value, ',')[2]) AS colour
    FROM rec
    WHERE contains(value, ',') AND lower(string_split(value, ',')[2]) IN ('red', 'green', 'blue')
), latest AS (
    SELECT user, colour FROM (
        SELECT user, colour, row_number() OVER (PARTITION BY user
               ORDER BY ingest_ts DESC, log_partition DESC, log_offset DESC) AS rn FROM kept) WHERE rn = 1
)
SELECT c.colour, CAST(count(l.user) AS BIGINT) AS users
FROM (SELECT DISTINCT colour FROM kept) c LEFT JOIN latest l USING (colour)
GROUP BY c.colour
