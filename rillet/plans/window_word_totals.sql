-- Words of arrived lines per 20-second tumbling window of arrival time, with the report line.
WITH lines AS (
    SELECT epoch_us(arrival_time) // 1000 AS ms,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM arrived_lines
), words AS (
    SELECT (ms // 20000) * 20000 AS window_start_ms,
           unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines
), counted AS (
    SELECT word, CAST(window_start_ms AS BIGINT) AS window_start_ms,
           CAST(window_start_ms + 20000 AS BIGINT) AS window_end_ms,
           CAST(count(*) AS BIGINT) AS n
    FROM words GROUP BY word, window_start_ms
)
SELECT word, window_start_ms, window_end_ms, n,
       printf('Word: %s; Window: %d - %d; count: %d', word, window_start_ms, window_end_ms, n) AS line
FROM counted
