-- Kept choice lines per colour (DuckDB).
WITH rec AS (SELECT DISTINCT ON (log_partition, log_offset) * FROM choice_lines
), kept AS (
    SELECT *, lower(string_split(value, ',')[1]) AS user, lower(string_split(value, ',')[2]) AS colour
    FROM rec
    WHERE contains(value, ',') AND lower(string_split(value, ',')[2]) IN ('red', 'green', 'blue')
)
SELECT colour, CAST(count(*) AS BIGINT) AS records FROM kept GROUP BY colour
