-- Occurrences of every word over all arrived lines (one trailing CR removed first).
WITH lines AS (
    SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM arrived_lines
), words AS (
    SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
