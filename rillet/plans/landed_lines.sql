-- Arrived lines as landed: arrival time unchanged, one trailing CR removed.
SELECT arrival_time,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
FROM arrived_lines
