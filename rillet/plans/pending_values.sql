-- Per key with an odd number of non-null values, the last value in seq order.
SELECT key, CAST(max(seq) AS BIGINT) AS pending_seq, CAST(arg_max(value, seq) AS BIGINT) AS pending_value
FROM keyed_values
WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key
HAVING count(*) % 2 = 1
