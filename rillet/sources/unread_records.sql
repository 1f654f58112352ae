-- Records of the player topic at or after the engagement group's committed offset per partition.
WITH committed AS (
    SELECT partition, max(next_offset) AS next_offset
    FROM consumer_offsets
    WHERE group_id = 'engagement-rate-job' AND topic = 'game.server.events.v1'
    GROUP BY partition
)
SELECT m.key, m.value, m.topic, m.partition, m."offset", m.timestamp, m.timestampType
FROM player_messages m LEFT JOIN committed c USING (partition)
WHERE m.topic = 'game.server.events.v1' AND (c.next_offset IS NULL OR m."offset" >= c.next_offset)
