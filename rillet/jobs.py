"""Batch jobs over a folder of tables, one function per job: ``job(spark, folder)``.

Each reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``) and returns the
job's result as a DataFrame. Building a job that decodes messages reads the schema registry, a small
table, and one with running totals stores its rows (see :mod:`rillet.storage`); all else is computed when
the caller writes or collects the result.
Streaming forms of the jobs live in :mod:`rillet.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans import chat, decode, engagement, offline, pairs, players, words
from rillet.sources import kafka
from rillet.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "player_messages")


def _schemas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "avro_schemas")


def player_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed player events decoded from the player topic."""
    return decode.decode_player_events(_messages(spark, folder), _schemas(spark, folder))


def schema_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every registry schema that decoding needs: record name, namespace, fields,
    mapped event type, and whether it has a long eventTime and a nullable playerId."""
    return decode.schema_catalog(_schemas(spark, folder)).select(*decode.CATALOG_COLUMNS)


def decode_player_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed player events decoded from the player topic, ready for the engagement and offline
    jobs."""
    return player_events(spark, folder)


def decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: player-topic messages that cannot become events, with the first reason
    each fails."""
    return decode.decode_rejects(_messages(spark, folder), _schemas(spark, folder))


def decode_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality report: messages per schema id and outcome (event type, reject reason or
    silent drop)."""
    return decode.decode_summary(_messages(spark, folder), _schemas(spark, folder))


def player_id_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw player id text seen on the topic, whether it is valid, its canonical form and
    how many messages carry it."""
    return decode.player_id_normalization(_messages(spark, folder), _schemas(spark, folder))


def engagement_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running registration and online counts and the online-to-registered rate after every
    event, with report lines."""
    return engagement.engagement_rate_job(_messages(spark, folder), _schemas(spark, folder))


def observed_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Final values of the engagement job's side counters: registrations and net online changes."""
    return engagement.observed_counters(player_events(spark, folder))


def hourly_engagement_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The running counts and rate as they stand at the end of each UTC hour of broker time."""
    return engagement.hourly_engagement_snapshot(player_events(spark, folder))


def player_running_online(spark: SparkSession, folder: str) -> DataFrame:
    """Per player, running registration and online counts after each of the player's events."""
    return engagement.player_running_online(player_events(spark, folder))


def committed_offset_start(spark: SparkSession, folder: str) -> DataFrame:
    """The records a consumer group reads when it starts: from its committed offsets, else from
    the earliest."""
    return kafka.committed_offset_start(
        _messages(spark, folder), read_table(spark, folder, "consumer_offsets")
    )


def engagement_from_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh engagement report over the records a consumer group has not consumed yet,
    counting from zero."""
    return engagement.engagement_from_committed_offsets(
        _messages(spark, folder), _schemas(spark, folder), read_table(spark, folder, "consumer_offsets")
    )


def offline_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding 20 s window, the count of per-player offline markers of the previous sliding
    window, with report lines."""
    return offline.offline_count_job(player_events(spark, folder))


def players_with_and_without_offline(spark: SparkSession, folder: str) -> DataFrame:
    """Per sliding 20 s window, the active players with and without an offline event."""
    return offline.players_with_and_without_offline(player_events(spark, folder))


def offline_players_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The with-and-without-offline player counts over 4-hour windows starting every hour."""
    return offline.players_with_and_without_offline(
        player_events(spark, folder), length="4 hours", slide="1 hour"
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events that arrive too late for a 2 s watermark, with how many of their windows had
    already closed."""
    return offline.late_events(player_events(spark, folder))


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text file, numbered from 1, split at LF with one trailing CR removed."""
    return words.text_scan(read_table(spark, folder, "text_files"))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every line, numbered from 1: pieces between single spaces, keeping empty words."""
    return words.tokenize_lines(words.text_scan(read_table(spark, folder, "text_files")))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word over all text files."""
    return words.word_count_job(read_table(spark, folder, "text_files"))


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word per text file."""
    return words.word_count_per_file(read_table(spark, folder, "text_files"))


def windowed_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words of arrived lines per 20 s tumbling window of arrival time, with report lines."""
    return words.windowed_word_count(read_table(spark, folder, "arrived_lines"))


def pairwise_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the truncated average of every two consecutive values in seq order."""
    return pairs.pairwise_average_job(read_table(spark, folder, "keyed_values"))


def count_window_pending(spark: SparkSession, folder: str) -> DataFrame:
    """Per key with an odd number of values, the last value, still waiting for a partner."""
    return pairs.count_window_pending(read_table(spark, folder, "keyed_values"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and committed partition of the player topic, the end offset and the
    group's lag."""
    return kafka.consumer_lag(_messages(spark, folder), read_table(spark, folder, "consumer_offsets"))


def event_time_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per Kafka partition, events ahead of their broker time or behind it by more than the
    watermark delay."""
    return offline.event_time_skew(player_events(spark, folder))


def live_start_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each consumer group starts reading every partition of the player topic, and how many
    messages await it there."""
    return kafka.live_start_offsets(_messages(spark, folder), read_table(spark, folder, "consumer_offsets"))


def engagement_by_players(spark: SparkSession, folder: str) -> DataFrame:
    """After every event: how many players are registered and online, each counted once, and the rate."""
    return players.engagement_by_players(player_events(spark, folder))


def player_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """When every player came online and went offline again, for play-time reports."""
    return players.player_sessions(player_events(spark, folder))


def decode_client_messages(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every message of the client topic, whose records may hold arrays, maps and
    nested types: its event, or why it gave none."""
    catalog = decode.schema_catalog(read_table(spark, folder, "client_schemas"))
    decoded = decode.decode_messages(read_table(spark, folder, "client_messages"), catalog, decode.CLIENT_TOPIC)
    return decoded.select(F.col("partition").cast("bigint").alias("partition"), "offset", "outcome", "event_time", "player_id")


def peak_players_online(spark: SparkSession, folder: str) -> DataFrame:
    """Hour by hour, how many players are online at once at most and on average, for planning capacity."""
    return players.peak_players_online(player_events(spark, folder))


def registration_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the players who registered on each day, the share that came online on that and every later day."""
    return players.registration_retention(player_events(spark, folder))


def chat_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most used words of player chat in every hour."""
    return chat.top_words(chat.chat_messages(_messages(spark, folder), _schemas(spark, folder)))
