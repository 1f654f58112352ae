-- Words of every line: pieces between single spaces, trailing empty pieces dropped.
WITH pieces AS (
    SELECT path,
           generate_subscripts(string_split(content, chr(10)), 1) AS pos,
           unnest(string_split(content, chr(10))) AS piece,
           len(string_split(content, chr(10))) AS n
    FROM text_files
), lines AS (
    SELECT path,
           CAST(pos AS BIGINT) AS line_no,
           CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line
    FROM pieces
    WHERE NOT (pos = n AND piece = '')
), split AS (
    SELECT path, line_no,
           CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS words
    FROM lines
)
SELECT path, line_no,
       CAST(generate_subscripts(words, 1) AS BIGINT) AS token_no,
       unnest(words) AS token
FROM split
