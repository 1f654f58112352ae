-- Occurrences of every distinct word over all text files.
WITH pieces AS (
    SELECT unnest(string_split(content, chr(10))) AS piece,
           generate_subscripts(string_split(content, chr(10)), 1) AS pos,
           len(string_split(content, chr(10))) AS n
    FROM text_files
), lines AS (
    SELECT CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line
    FROM pieces
    WHERE NOT (pos = n AND piece = '')
), words AS (
    SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(line, ' '), ' ') END) AS word
    FROM lines
)
SELECT word, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY word
