-- Truncated average of each two consecutive non-null values per key in seq order.
WITH placed AS (
    SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS place
    FROM keyed_values
    WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT key, CAST((place - 1) // 2 AS BIGINT) AS window_index,
       CAST(sum(value) // 2 AS BIGINT) AS average
FROM placed
GROUP BY key, (place - 1) // 2
HAVING count(*) = 2
