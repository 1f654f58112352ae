"""What players talk about: words of the chat messages on the player topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.text import split_words
from rillet.plans import decode

CHAT_RECORD = "PlayerChatted"


def chat_messages(messages: DataFrame, schemas: DataFrame, topic: str = decode.PLAYER_TOPIC) -> DataFrame:
    """``event_time`` and ``text`` of every chat message that isn't rejected, with or without a player id."""
    catalog = decode.schema_catalog(schemas)
    decoded = decode.decode_messages(messages, catalog, topic)
    chats = decoded.where(F.col("reason").isNull() & (F.col("record_name") == CHAT_RECORD))
    text = decode.text_field(catalog, "text")(F.col("value"), F.col("schema_id"))
    return chats.select(F.timestamp_millis("event_time_ms").alias("event_time"), text.alias("text"))


def top_words(chats: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` used words of every hour (UTC): ``hour_start, rank, word, n``.

    Words are those of :mod:`rillet.functions.text`. Equally frequent ones rank by code points. Each
    task passes on only its own best of an hour, so no task sorts all words of one.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    words = chats.select(hour.alias("hour_start"), F.explode(split_words(F.col("text"))).alias("word"))
    counted = words.groupBy("hour_start", "word").agg(F.count("*").alias("n"))
    rank = F.row_number().over(Window.partitionBy("hour_start").orderBy(F.desc("n"), "word"))
    return counted.withColumn("rank", rank).where(F.col("rank") <= most).select("hour_start", "rank", "word", "n")
