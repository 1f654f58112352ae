"""Average of every two consecutive values per key, in arrival order.

Per key, values are taken in ``seq`` order (rows with a null key or value take no place) and
paired first with second, third with fourth, and so on. Each completed pair gives
``(a + b) div 2``, truncated toward zero; a last value without a partner waits.

A value's place in its key is a running count, computed with the running sum of
:mod:`rillet.operators.running`, so a key holding a large share of the rows is still spread over
many tasks. Pairs are then two-row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.running import HOT_ROWS, running_sums

PAIR_SIZE = 2


def valid_values(keyed_values: DataFrame) -> DataFrame:
    return keyed_values.where(F.col("key").isNotNull() & F.col("value").isNotNull())


def with_place(values: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``place``: 1 for a key's first value in ``seq`` order, 2 for the next, ..."""
    return running_sums(values, ("seq",), {"place": F.lit(1)}, partition_by=("key",), hot_rows=hot_rows)


def pairwise_average_job(
    keyed_values: DataFrame, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """``key, window_index, average`` for every completed pair of each key."""
    return pair_averages(with_place(valid_values(keyed_values), hot_rows))


def pair_averages(placed: DataFrame) -> DataFrame:
    """``key, window_index, average`` of the complete pairs among values with their ``place``."""
    pairs = placed.groupBy(
        "key", ((F.col("place") - 1) / PAIR_SIZE).cast("bigint").alias("window_index")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        # Exact even where a + b would overflow a long; the average itself always fits.
        F.sum(F.col("value").cast("decimal(20,0)")).alias("_sum"),
    )
    complete = pairs.where(F.col("_n") == PAIR_SIZE)
    return complete.select(
        "key", "window_index", F.expr(f"_sum div {PAIR_SIZE}").cast("bigint").alias("average")
    )


def count_window_pending(keyed_values: DataFrame) -> DataFrame:
    """Per key with an odd number of values: the last value, still waiting for a partner.

    A grouped aggregate (count and the value at the largest ``seq``), combined inside each task
    before the shuffle, so a hot key is cheap.
    """
    per_key = valid_values(keyed_values).groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("seq", "value"), F.col("seq")).alias("_last"),
    )
    return per_key.where(F.col("_n") % PAIR_SIZE == 1).select(
        "key",
        F.col("_last.seq").alias("pending_seq"),
        F.col("_last.value").alias("pending_value"),
    )
