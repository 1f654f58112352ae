-- Kafka consumer lag per group and committed partition of the player topic.
WITH ends AS (
    SELECT partition, max("offset") + 1 AS end_offset
    FROM player_messages WHERE topic = 'game.server.events.v1' GROUP BY partition
), commits AS (
    SELECT group_id, partition, max(next_offset) AS next_offset
    FROM consumer_offsets WHERE topic = 'game.server.events.v1' GROUP BY group_id, partition
)
SELECT c.group_id, c.partition, c.next_offset,
       CAST(coalesce(e.end_offset, 0) AS BIGINT) AS end_offset,
       CAST(greatest(coalesce(e.end_offset, 0) - c.next_offset, 0) AS BIGINT) AS lag
FROM commits c LEFT JOIN ends e USING (partition)
