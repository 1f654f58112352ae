"""Word counts over the stream of arrived lines, and landing the lines in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import strip_one_cr
from rillet.plans import words
from rillet.sinks.text import BATCH_COLUMN, complete_batch, list_batches, read_latest_run, write_batch
from rillet.streaming.common import require_checkpoint, with_trigger


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1000
) -> DataFrame:
    """Lines of the text files arriving in ``folder`` as a stream, stamped with their arrival.

    Files are split at LF; one trailing CR is removed from each line. ``arrival_time`` is the
    processing time of the micro-batch that read the line (one value per batch). A micro-batch
    takes at most ``max_files_per_trigger`` files (``None`` for no bound), so a backlog is read
    in bounded batches.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder, lineSep="\n")
    return with_arrival_time(lines.select(strip_one_cr(F.col("value")).alias("line")))


def with_arrival_time(lines: DataFrame) -> DataFrame:
    """Stamp live lines with the processing time as ``arrival_time``."""
    return lines.withColumn("arrival_time", F.current_timestamp())


def windowed_word_count_stream(arrived: DataFrame, window: str = words.WINDOW) -> DataFrame:
    """Tumbling-window word counts with arrival time as the clock.

    Lines come in arrival order, so a zero watermark delay loses nothing and each window is
    emitted once, as soon as a later line shows that its end has passed.
    """
    return words.windowed_word_count(arrived.withWatermark("arrival_time", "0 seconds"), window)


def start_windowed_word_count(
    arrived: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    lines_path: str | None = None,
) -> StreamingQuery:
    """Write the windowed report rows (Parquet), and their lines (text) through one writer.

    The first batch of a fresh query replaces whatever an earlier run left in the outputs;
    every batch then lands in its own partition, so a replayed batch replaces its first attempt.
    """
    result = windowed_word_count_stream(arrived)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            targets = [(batch, output, "parquet")]
            if lines_path:
                targets.append((batch.select("line").repartition(1), lines_path, "text"))
            for df, path, fmt in targets:
                # Spark sorts rows by a partition column unless it sees that the column is constant, so
                # it is added last. The one task with all lines would have to sort them in memory.
                rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
                writer = rows.write.partitionBy(BATCH_COLUMN).format(fmt)
                if batch_id == 0:
                    writer.mode("overwrite").save(path)
                else:
                    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
        finally:
            batch.unpersist()

    writer = (
        result.writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", require_checkpoint(checkpoint))
    )
    return with_trigger(writer, available_now).start()


def word_totals_stream(arrived: DataFrame) -> DataFrame:
    """Running word totals over all lines so far (an aggregation kept in the state store)."""
    return words.word_count(arrived.select(strip_one_cr(F.col("line")).alias("line")))


def start_word_totals(
    arrived: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Record the word totals that changed in each micro-batch (update mode), exactly once.

    A batch writes only the words it touched, with their new totals, into its own partition;
    :func:`read_word_totals` reads the current totals back as each word's latest row.
    """
    result = word_totals_stream(arrived)
    list_batches(arrived.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)
        complete_batch(batch.sparkSession, output, batch_id)

    writer = (
        result.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", require_checkpoint(checkpoint))
    )
    return with_trigger(writer, available_now).start()


def latest_totals(updates: DataFrame) -> DataFrame:
    """Current totals from one run's per-batch updates (with their batch column): each word's latest."""
    return updates.groupBy("word").agg(F.max_by("n", BATCH_COLUMN).alias("n"))


def read_word_totals(spark: SparkSession, output: str) -> DataFrame:
    """Current totals of the latest run; one on a new checkpoint counts from the start again."""
    return latest_totals(read_latest_run(spark, output))


def start_line_ingest(
    arrived: DataFrame, output: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Land arrived lines (one trailing CR removed) in a Parquet table, exactly once.

    Spark's file sink records every committed batch in the table's metadata log, so a replay
    after a failure never duplicates rows.
    """
    landed = arrived.select("arrival_time", strip_one_cr(F.col("line")).alias("line"))
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", require_checkpoint(checkpoint))
    )
    return with_trigger(writer, available_now).start()
