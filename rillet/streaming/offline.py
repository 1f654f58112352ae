"""Offline counts per sliding window as continuous event-time jobs.

Events carry a watermark 2 seconds behind the largest event time seen (Spark advances it once
per micro-batch). Windows are emitted once, when the watermark passes their end, in append mode;
events behind the watermark are left out of windows that have closed. Both stages of the
chained count are stateful aggregations in one query, the second windowing the first's
``window_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans import decode, offline
from rillet.sinks.text import (
    complete_batch,
    list_batches,
    read_hourly_text,
    write_batch,
    write_batch_hourly_text,
)
from rillet.streaming.common import require_checkpoint, with_trigger


def watermarked_events(
    messages: DataFrame, schemas: DataFrame, delay: str = offline.WATERMARK_DELAY
) -> DataFrame:
    """Decoded events of the message stream with an event-time watermark."""
    catalog = decode.schema_catalog(schemas)
    events = decode.events_of(decode.decode_messages(messages, catalog, events_only=True))
    return events.withWatermark("event_time", delay)


def offline_count_stream(events: DataFrame, length: str = offline.LENGTH, slide: str = offline.SLIDE) -> DataFrame:
    """The chained marker count over watermarked events (see :func:`offline.offline_count_job`)."""
    per_player = events.groupBy("player_id", F.window("event_time", length, slide).alias("window")).agg(
        F.bool_or(F.col("event_type") == "OFFLINE").alias("_offline")
    )
    markers = per_player.where("_offline").select(F.window_time("window").alias("marker_time"))
    counted = markers.groupBy(F.window("marker_time", length, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return offline.with_offline_line(
        counted.select(
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
            "n",
        )
    )


def players_with_and_without_offline_stream(
    events: DataFrame, length: str = offline.LENGTH, slide: str = offline.SLIDE
) -> DataFrame:
    """Active players with and without an offline event per window, over watermarked events."""
    per_player = events.groupBy(F.window("event_time", length, slide).alias("window"), "player_id").agg(
        F.bool_or(F.col("event_type") == "OFFLINE").alias("_offline")
    )
    per_window = per_player.groupBy("window").agg(
        F.count_if(F.col("_offline")).alias("players_with_offline"),
        F.count_if(~F.col("_offline")).alias("players_without_offline"),
    )
    return per_window.select(*offline.bounds_ms(), "players_with_offline", "players_without_offline")


def start_window_stream(
    result: DataFrame,
    output: str,
    checkpoint: str,
    lines_path: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Append each closed window's row to ``output`` (and its line to hourly text folders)."""
    list_batches(result.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, output, batch_id)
            if lines_path and "line" in batch.columns:
                timed = batch.withColumn("_start", F.timestamp_millis("window_start_ms"))
                write_batch_hourly_text(timed, lines_path, "_start", batch_id)
            complete_batch(batch.sparkSession, output, batch_id)
        finally:
            batch.unpersist()

    writer = (
        result.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", require_checkpoint(checkpoint))
    )
    return with_trigger(writer, available_now).start()


def read_report_lines(spark: SparkSession, lines_path: str, output: str | None = None) -> DataFrame:
    """The offline count's lines in their hourly folders: ``hour, window_start_ms, line``.

    With ``output``, the table of the same report, lines of batches that are not complete are left out.
    """
    start = F.regexp_extract("line", r"([0-9]{10,})", 1).cast("bigint")
    return read_hourly_text(spark, lines_path, output).select("hour", start.alias("window_start_ms"), "line")
