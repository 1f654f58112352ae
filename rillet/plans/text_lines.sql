-- Lines of every text file: split at LF, one trailing CR removed, no empty line after a final LF.
WITH pieces AS (
    SELECT path,
           generate_subscripts(string_split(content, chr(10)), 1) AS pos,
           unnest(string_split(content, chr(10))) AS piece,
           len(string_split(content, chr(10))) AS n
    FROM text_files
)
SELECT path,
       CAST(pos AS BIGINT) AS line_no,
       CASE WHEN suffix(piece, chr(13)) THEN left(piece, length(piece) - 1) ELSE piece END AS line
FROM pieces
WHERE NOT (pos = n AND piece = '')
