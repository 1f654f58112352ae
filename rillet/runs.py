"""Batch jobs that write their results: tables, quarantine and report lines.

Each ``run_*`` function reads its tables from ``folder`` and writes to the given paths. Tables are
Parquet; report lines are UTF-8 text. By default a run refuses to write over existing output;
pass ``mode="overwrite"`` to replace it. The windowed word count always replaces its single text
output, which is what that report is for.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rillet.plans import decode, engagement, offline, words
from rillet.sinks.text import write_hourly_text, write_single_text
from rillet.sources.tables import read_table


def run_decode(
    spark: SparkSession,
    folder: str,
    events_path: str,
    quarantine_path: str,
    strict: bool = False,
    mode: str = "errorifexists",
    tables: tuple[str, str] = ("player_messages", "avro_schemas"),
    topic: str = decode.PLAYER_TOPIC,
) -> None:
    """Write the events table and the quarantine (rejects with raw key, value and reason).

    Events are partitioned by the ``day`` of their broker time, so jobs over a time range read
    only the days they need. With ``strict`` the job fails at the first reject instead.
    ``tables`` names the messages and their schema registry.
    """
    messages, schemas = (read_table(spark, folder, name) for name in tables)
    decoded = decode.decode_messages(messages, decode.schema_catalog(schemas), topic)
    if strict:
        decoded = decode.fail_on_rejects(decoded)
    decoded = decoded.persist()
    try:
        events = decode.events_of(decoded).withColumn("day", F.to_date("timestamp"))
        events.write.mode(mode).partitionBy("day").parquet(events_path)
        decode.rejects_of(decoded, with_payload=True).write.mode(mode).parquet(quarantine_path)
    finally:
        decoded.unpersist()


def run_engagement(
    spark: SparkSession,
    folder: str,
    output: str,
    lines_path: str,
    quarantine_path: str,
    mode: str = "errorifexists",
) -> None:
    """Write the engagement report rows, its lines in hourly folders and the quarantine."""
    messages = read_table(spark, folder, "player_messages")
    schemas = read_table(spark, folder, "avro_schemas")
    decoded = decode.decode_messages(messages, decode.schema_catalog(schemas))
    decoded = decoded.select(
        "key", "value", *decode.EVENT_COLUMNS, "schema_id", "reason", "outcome"
    ).persist()
    try:
        decode.rejects_of(decoded, with_payload=True).write.mode(mode).parquet(quarantine_path)
        rows = engagement.engagement_report(decode.events_of(decoded)).persist()
        rows.drop("timestamp").write.mode(mode).parquet(output)
        write_hourly_text(rows, lines_path, "timestamp", mode=mode)
        rows.unpersist()
    finally:
        decoded.unpersist()


def run_offline_count(
    spark: SparkSession, folder: str, output: str, lines_path: str, mode: str = "errorifexists"
) -> None:
    """Write the chained offline counts and their lines in hourly folders of window start."""
    messages = read_table(spark, folder, "player_messages")
    events = decode.decode_player_events(messages, read_table(spark, folder, "avro_schemas"))
    rows = offline.offline_count_job(events).persist()
    try:
        rows.write.mode(mode).parquet(output)
        timed = rows.withColumn("_start", F.timestamp_millis("window_start_ms"))
        write_hourly_text(timed, lines_path, "_start", mode=mode)
    finally:
        rows.unpersist()


def run_windowed_word_count(spark: SparkSession, folder: str, lines_path: str) -> None:
    """Write all windowed word-count lines through one writer, replacing the previous output."""
    write_single_text(words.windowed_word_count(read_table(spark, folder, "arrived_lines")), lines_path)


def run_word_count(
    spark: SparkSession, folder: str, output: str, mode: str = "errorifexists"
) -> None:
    """Write the ``word, n`` rows of every word over the text files."""
    words.word_count_job(read_table(spark, folder, "text_files")).write.mode(mode).parquet(output)


def run_word_count_folder(
    spark: SparkSession, text_folder: str, output: str, mode: str = "errorifexists"
) -> None:
    """Write the ``word, n`` rows of every word over all files of a folder of UTF-8 text."""
    words.word_count_folder(spark, text_folder).write.mode(mode).parquet(output)
