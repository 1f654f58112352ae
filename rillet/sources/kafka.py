"""Kafka-shaped message tables and streams.

The jobs read records with Spark's Kafka columns (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``), whether they come from the Kafka connector or from a
table holding a dump of the topic. A record is identified by (topic, partition, offset).
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

# Arrival order of a topic's records: broker time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")

# The consumer group the engagement job commits offsets under.
DEFAULT_GROUP = "engagement-rate-job"


def committed_offset_start(
    messages: DataFrame,
    consumer_offsets: DataFrame,
    group: str = DEFAULT_GROUP,
    topic: str = "game.server.events.v1",
) -> DataFrame:
    """The records a consumer group reads when it starts.

    For each partition where ``group`` has a committed offset for ``topic``: the records at or
    after it; for partitions without one: all of them (the earliest offset). A committed offset
    past the partition's end selects nothing. The committed-offsets table is small (one row per
    group and partition), so it is broadcast.
    """
    committed = (
        consumer_offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max("next_offset").alias("_next_offset"))
    )
    records = messages.where(F.col("topic") == topic)
    # One row per partition of one topic: bounded by the topic's partition count.
    joined = records.join(F.broadcast(committed), "partition", "left")
    selected = joined.where(
        F.col("_next_offset").isNull() | (F.col("offset") >= F.col("_next_offset"))
    )
    return selected.select(*MESSAGE_COLUMNS)


def starting_offsets_json(
    consumer_offsets: DataFrame,
    partitions: int,
    group: str = DEFAULT_GROUP,
    topic: str = "game.server.events.v1",
) -> str:
    """The ``startingOffsets`` option for Spark's Kafka source from a group's commits.

    Spark wants all of the topic's ``partitions`` named; those without a commit start at the
    earliest offset (-2 in Kafka's option syntax). The offsets table has one row per group and
    partition, so collecting one group's rows is small.
    """
    rows = (
        consumer_offsets.where((F.col("group_id") == group) & (F.col("topic") == topic))
        .groupBy("partition")
        .agg(F.max("next_offset").alias("next_offset"))
        .collect()
    )
    earliest = {str(p): -2 for p in range(partitions)}
    return json.dumps({topic: earliest | {str(r["partition"]): int(r["next_offset"]) for r in rows}})


def live_start_offsets(
    messages: DataFrame,
    consumer_offsets: DataFrame,
    new_group: str = "new-group",
    topic: str = "game.server.events.v1",
) -> DataFrame:
    """Where every consumer group starts reading each partition, and how many records await it.

    Columns: ``group_id, partition, start_offset, messages``, for all groups that ever committed and
    one that never did. ``start_offset`` is the group's commit, or -2 (the earliest record) without one.
    Records are counted once between neighbouring starts, not once per group.
    """
    records = messages.where(F.col("topic") == topic)
    groups = consumer_offsets.select("group_id").union(consumer_offsets.sparkSession.createDataFrame([(new_group,)], "g string"))
    commits = consumer_offsets.where(F.col("topic") == topic).groupBy("group_id", "partition")
    # Some partitions times some groups: a table that doesn't grow with the records.
    starts = records.select("partition").distinct().crossJoin(groups.distinct())
    starts = starts.join(commits.agg(F.max("next_offset").alias("start_offset")), ["group_id", "partition"], "left")
    starts = starts.withColumn("start_offset", F.coalesce("start_offset", F.lit(-2)))
    points = starts.groupBy("partition").agg(F.sort_array(F.collect_set("start_offset")).alias("_points"))
    passed = F.size(F.filter("_points", lambda point: point <= F.col("offset")))
    counted = records.join(F.broadcast(points), "partition").groupBy("partition", passed.alias("_passed"))
    reads = F.col("_passed") >= F.array_position("_points", F.col("start_offset"))
    joined = starts.join(points, "partition").join(counted.agg(F.count(F.lit(1)).alias("_n")), "partition")
    return joined.groupBy("group_id", "partition", "start_offset").agg(
        F.coalesce(F.sum(F.when(reads, F.col("_n"))), F.lit(0)).alias("messages")
    )


# Records per micro-batch at most, so a backlog (or a first run from the earliest offsets) is
# read in bounded batches and every per-batch group stays bounded too.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 20_000_000


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "game.server.events.v1",
    starting_offsets: str = "earliest",
    options: Mapping[str, str] | None = None,
    max_offsets_per_trigger: int | None = DEFAULT_MAX_OFFSETS_PER_TRIGGER,
) -> DataFrame:
    """A streaming DataFrame over a Kafka topic (needs the Kafka connector on the classpath).

    Spark's source keeps its read positions in the query checkpoint; ``starting_offsets``
    applies only to a query's first run. Micro-batches hold at most
    ``max_offsets_per_trigger`` records (``None`` for no bound).
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_COLUMNS)


OFFSET_COLUMNS = ("group_id", "topic", "partition", "next_offset", "committed_at")


def next_offsets(batch: DataFrame, group: str) -> DataFrame:
    """A consumer group's commit for the records of one batch: per partition, the offset after
    the last record read, in the layout of the committed-offsets table."""
    return batch.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("next_offset")
    ).select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """The newest commit per (group, topic, partition) from a table of successive commits."""
    key = ["group_id", "topic", "partition"]
    latest = commits.groupBy(*key).agg(
        F.max_by(F.struct("next_offset", "committed_at"), F.col("committed_at")).alias("_c")
    )
    return latest.select(
        *key, F.col("_c.next_offset").alias("next_offset"), F.col("_c.committed_at").alias("committed_at")
    )


def consumer_lag(
    messages: DataFrame, consumer_offsets: DataFrame, topic: str = "game.server.events.v1"
) -> DataFrame:
    """Per consumer group and committed partition of ``topic``: how far the group is behind.

    ``end_offset`` is the offset after the partition's last record and ``lag`` is
    ``end_offset - next_offset`` (Kafka's consumer lag, gaps included), 0 when the commit is at
    or past the end. The per-partition end is an aggregate combined inside each task; the
    commits it is joined with are one row per group and partition.
    """
    ends = (
        messages.where(F.col("topic") == topic)
        .groupBy("partition")
        .agg((F.max("offset") + 1).alias("end_offset"))
    )
    commits = (
        consumer_offsets.where(F.col("topic") == topic)
        .groupBy("group_id", "partition")
        .agg(F.max("next_offset").alias("next_offset"))
    )
    joined = commits.join(ends, "partition", "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0))
    return joined.select(
        "group_id",
        "partition",
        "next_offset",
        end.alias("end_offset"),
        F.greatest(end - F.col("next_offset"), F.lit(0)).alias("lag"),
    )
