"""The pairwise average per key as a continuous job with per-key state.

Micro-batches follow ``seq``: no row of a later batch has a smaller ``seq`` than a row of an
earlier one. Per key, the state keeps the value still waiting for a partner and how many pairs
have been emitted; each batch's values of the key are sorted by ``seq`` and paired after the
pending one. The state lives in Spark's state store, so it survives restarts from the
checkpoint. A key's rows of one batch form one group, bounded by the batch size.

Where one key has more rows in a batch than a task should hold, :func:`start_split_pairwise_average` pairs
them in many tasks, and keeps what waits in a table instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators.running import HOT_ROWS, running_sums
from rillet.plans.pairs import PAIR_SIZE, pair_averages, valid_values
from rillet.sinks.text import (
    BATCH_COLUMN,
    RUN_COLUMN,
    batch_is_written,
    complete_batch,
    list_batches,
    run_id,
    write_batch,
)
from rillet.storage import stored_tables
from rillet.streaming.common import require_checkpoint, with_trigger

OUTPUT_SCHEMA = "key bigint, window_index bigint, average bigint"
STATE_SCHEMA = "pending_seq bigint, pending_value bigint, has_pending boolean, pairs bigint"
PENDING_SCHEMA = "key bigint, pending_seq bigint, pending_value bigint"


def truncated_averages(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Averages of two 64-bit numbers each, rounded towards zero, exact also where their sum overflows."""
    floor = (first >> 1) + (second >> 1) + (first & second & 1)
    return floor + ((first ^ second) & 1 & (floor < 0))


def pair_up(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Pair one key's new values after its pending value; emit the completed pairs."""
    _, pending_value, has_pending, pairs = state.get if state.exists else (None, None, False, 0)
    rows = pd.concat(list(batches), ignore_index=True).sort_values("seq", kind="stable")
    values = rows["value"].to_numpy(np.int64)
    if has_pending:
        values = np.insert(values, 0, pending_value)
    done = len(values) // PAIR_SIZE
    pending = (int(rows["seq"].iloc[-1]), int(values[-1]), True) if len(values) % PAIR_SIZE else (None, None, False)
    state.update((*pending, pairs + done))
    if done:
        first, second = values[: done * PAIR_SIZE].reshape(-1, PAIR_SIZE).T
        yield pd.DataFrame({"key": key[0], "window_index": np.arange(pairs, pairs + done), "average": truncated_averages(first, second)})


def pairwise_average_stream(keyed_values: DataFrame) -> DataFrame:
    """Completed pairs of a stream of ``seq, key, value`` rows (append output)."""
    return valid_values(keyed_values).groupBy("key").applyInPandasWithState(
        pair_up, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def start_pairwise_average(
    keyed_values: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append completed pairs to a Parquet table, exactly once, resuming from the checkpoint."""
    writer = (
        pairwise_average_stream(keyed_values)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", require_checkpoint(checkpoint))
    )
    return with_trigger(writer, available_now).start()


def start_split_pairwise_average(
    keyed_values: DataFrame, output: str, checkpoint: str, available_now: bool = False, hot_rows: int = HOT_ROWS
) -> StreamingQuery:
    """Write completed pairs to ``output`` (see :func:`rillet.sinks.text.read_batches`), exactly once.

    A table beside the output has one row per key after each batch: its last ``seq``, how many ``values`` it had,
    and the last ``value``, which waits if that number is odd. The row joins the next batch as if it were that
    many values, so the running count that places values in their key goes on from it, and keys with more
    than ``hot_rows`` rows are spread over tasks as in the batch job.
    """
    keys_path = f"{output.rstrip('/')}/_keys"
    list_batches(keyed_values.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = valid_values(batch).select("key", "seq", "value", F.lit(1).cast("bigint").alias("values"))
        # Nothing is written as long as no valid value has come.
        if batch_id and batch_is_written(spark, keys_path, batch_id - 1):
            before = f"{keys_path}/{RUN_COLUMN}={run_id(spark)}/{BATCH_COLUMN}={batch_id - 1}"
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(before))
        with stored_tables():
            placed = running_sums(rows, ("seq",), {"place": F.col("values")}, partition_by=("key",), hot_rows=hot_rows)
            # A known key's row stands for a value only if that value still waits.
            write_batch(pair_averages(placed.where(F.col("values") % PAIR_SIZE == 1)), output, batch_id)
            last = F.max_by(F.struct("seq", "value", F.col("place").alias("values")), "seq").alias("last")
            write_batch(placed.groupBy("key").agg(last).select("key", "last.*"), keys_path, batch_id)
        complete_batch(spark, output, batch_id)

    writer = keyed_values.writeStream.foreachBatch(write).option("checkpointLocation", require_checkpoint(checkpoint))
    return with_trigger(writer, available_now).start()
