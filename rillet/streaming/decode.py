"""Decode the player topic continuously into an events table and a quarantine table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.plans import decode
from rillet.sinks.text import (
    BATCH_COLUMN,
    RUN_COLUMN,
    batch_is_written,
    complete_batch,
    list_batches,
    write_batch,
)
from rillet.streaming.common import require_checkpoint, with_trigger


EVENT_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, event_time timestamp, event_type string, player_id string"
)
#: The schema registry: a table that stays as it is, or a function that reads it as it is now.
Registry = DataFrame | Callable[[SparkSession], DataFrame]


def decoded_stream(messages: DataFrame, schemas: DataFrame, topic: str = decode.PLAYER_TOPIC) -> DataFrame:
    """The streaming messages with their decode outcome (decoding keeps no state)."""
    return decode.decode_messages(messages, decode.schema_catalog(schemas), topic)


def decoded_batch(batch: DataFrame, schemas: Registry, topic: str = decode.PLAYER_TOPIC) -> DataFrame:
    """The messages of one micro-batch with their decode outcome.

    If ``schemas`` is a function the registry is read anew, so schemas that were registered after the
    stream started are known without a restart.
    """
    now = schemas if isinstance(schemas, DataFrame) else schemas(batch.sparkSession)
    return decode.decode_messages(batch, decode.schema_catalog(now), topic)


def start_decode_stream(
    messages: DataFrame,
    schemas: Registry,
    events_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    topic: str = decode.PLAYER_TOPIC,
) -> StreamingQuery:
    """Append decoded events to ``events_path`` and rejects (with raw key and value and the
    reason) to ``quarantine_path``, each micro-batch exactly once. Rejects never stop the stream.

    Other streams can read the events table as it grows (:func:`read_event_stream`): a batch's events are
    written last and never again, so a replay after a failure doesn't add files they have read.
    """

    list_batches(messages.sparkSession, events_path)

    def write(messages: DataFrame, batch_id: int) -> None:
        if batch_is_written(messages.sparkSession, events_path, batch_id):
            complete_batch(messages.sparkSession, events_path, batch_id)
            return
        batch = decoded_batch(messages, schemas, topic).persist()
        try:
            write_batch(decode.rejects_of(batch, with_payload=True), quarantine_path, batch_id)
            write_batch(decode.events_of(batch), events_path, batch_id)
            complete_batch(batch.sparkSession, events_path, batch_id)
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(write).option(
        "checkpointLocation", require_checkpoint(checkpoint)
    )
    return with_trigger(writer, available_now).start()


def read_event_stream(spark: SparkSession, events_path: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The events table of :func:`start_decode_stream` as a stream, in the order it was written.

    A windowed job keeps one plan from its start to its end, so it can't decode with schemas that are
    registered later; the decoding job can, and windows over its events count them without a restart.
    """
    # The folders' columns are named too, as the table may have no folders yet when the stream starts.
    schema = f"{EVENT_SCHEMA}, {RUN_COLUMN} string, {BATCH_COLUMN} bigint"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(events_path).select(*decode.EVENT_COLUMNS)


def start_quarantine_stream(
    messages: DataFrame,
    schemas: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    topic: str = decode.PLAYER_TOPIC,
) -> StreamingQuery:
    """Append the rejected messages of the stream (raw key and value, reason) exactly once.

    Runs beside a windowed job on the same source, which keeps only the events.
    """
    decoded = decoded_stream(messages, schemas, topic)
    rejects = decode.rejects_of(decoded, with_payload=True)
    writer = (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_path)
        .option("checkpointLocation", require_checkpoint(checkpoint))
    )
    return with_trigger(writer, available_now).start()
