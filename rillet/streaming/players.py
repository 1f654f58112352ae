"""A table with every player's current state, kept up to date from the stream of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.plans import decode
from rillet.plans.players import player_status
from rillet.sinks.text import BATCH_COLUMN, complete_batch, list_batches, read_latest_run, write_batch
from rillet.streaming.common import require_checkpoint, with_trigger
from rillet.streaming.decode import decoded_stream


def start_player_status(
    messages: DataFrame,
    schemas: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    topic: str = decode.PLAYER_TOPIC,
) -> StreamingQuery:
    """Write the players that each micro-batch changed, with their new state, exactly once.

    The state of all players is in the query's checkpoint, so an event counts however late it comes.
    :func:`read_player_status` gives the table. Rejected messages are left out;
    :func:`rillet.streaming.decode.start_quarantine_stream` keeps them with their reason.
    """
    status = player_status(decode.events_of(decoded_stream(messages, schemas, topic)))
    list_batches(messages.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)
        complete_batch(batch.sparkSession, output, batch_id)

    writer = status.writeStream.outputMode("update").foreachBatch(write)
    return with_trigger(writer.option("checkpointLocation", require_checkpoint(checkpoint)), available_now).start()


def read_player_status(spark: SparkSession, output: str) -> DataFrame:
    """One row per player: its state after the last completed micro-batch of the latest run."""
    changed = read_latest_run(spark, output)
    state = F.struct(*[c for c in changed.columns if c != BATCH_COLUMN])
    return changed.groupBy("player_id").agg(F.max_by(state, BATCH_COLUMN).alias("state")).select("state.*")
