"""Text and table sinks of the jobs, for batch results and for micro-batches.

Micro-batch writers put each batch into its own ``run_id=<query>/batch_id=<n>`` partition and
overwrite only that partition, so a batch that Spark replays after a failure replaces its earlier
attempt: the output holds every batch exactly once. A query keeps its id in its checkpoint, so one
that starts on a new checkpoint adds to what earlier ones wrote.

A job that writes several outputs per batch keeps a list of completed batches beside its main output.
:func:`read_batches` and :func:`read_hourly_text` follow that list, so a job that stops between two writes
of a batch shows readers none of it. The resumed job writes the batch again and completes it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

HOUR_FOLDER_FORMAT = "yyyy-MM-dd--HH"
BATCH_COLUMN = "batch_id"
RUN_COLUMN = "run_id"
COMPLETE_FOLDER = "_complete"


def run_id(spark: SparkSession) -> str:
    """The id of the streaming query whose batch is being written; ``none`` outside of one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"


def hour_folder(ts: Column) -> Column:
    """Hourly folder name of a timestamp in UTC, e.g. ``2026-02-02--13``.

    ``date_format`` renders in the session time zone, so the instant is first shifted by the
    session zone's offset; the rendered wall clock is then the UTC one.
    """
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), HOUR_FOLDER_FORMAT)


def write_hourly_text(lines: DataFrame, path: str, time_col: str, mode: str = "append") -> None:
    """Write the ``line`` column as UTF-8 text into one folder per hour of ``time_col``.

    Folders are ``hour=yyyy-MM-dd--HH`` (Spark names partition folders ``column=value``).
    """
    out = lines.select("line", hour_folder(F.col(time_col)).alias("hour"))
    out.write.mode(mode).partitionBy("hour").text(path)


def read_hourly_text(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """The ``line`` of every line in hourly folders, with the ``hour`` of its folder.

    Lines of a streaming job are those of the batches that its main ``output`` lists as complete.
    """
    lines = spark.read.schema("line string, hour string").text(path, lineSep="\n")
    return (_completed(lines, output) if output else lines).select("hour", "line")


def compare_hourly_text(written: DataFrame, lines: DataFrame, time_col: str) -> DataFrame:
    """Per hour and distinct line: how often it was read back and how often the report has it.

    ``written`` comes from :func:`read_hourly_text`, ``lines`` is the report. Columns: ``hour, line,
    n_read, n_report``; the two counts are equal unless lines were lost, repeated or changed.
    """
    reported = lines.select(hour_folder(F.col(time_col)).alias("hour"), "line", F.lit(0).alias("_read"))
    both = written.select("hour", "line", F.lit(1).alias("_read")).unionByName(reported)
    return both.groupBy("hour", "line").agg(
        F.count_if(F.col("_read") == 1).alias("n_read"), F.count_if(F.col("_read") == 0).alias("n_report")
    )


def write_single_text(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column through one writer to one text output, replacing it.

    Only the final write runs in one task; the work before it keeps its parallelism.
    """
    lines.select("line").repartition(1).write.mode("overwrite").text(path)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch into its own partition, replacing an earlier attempt of it."""
    (
        df.withColumn(RUN_COLUMN, F.lit(run_id(df.sparkSession)))
        .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_COLUMN, BATCH_COLUMN)
        .format(fmt)
        .save(path)
    )


def batch_is_written(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether the running query has written this batch to ``path``.

    Spark moves a batch's folder into place as a whole once all its files are there.
    """
    try:
        spark.read.parquet(f"{path.rstrip('/')}/{RUN_COLUMN}={run_id(spark)}/{BATCH_COLUMN}={batch_id}")
    except AnalysisException:
        return False
    return True


def write_batch_hourly_text(lines: DataFrame, path: str, time_col: str, batch_id: int) -> None:
    """Hourly text folders for one micro-batch, replacing an earlier attempt of that batch.

    Lines are first dealt out by time, so that a task writes to few hours and an hour has few files.
    ``lines`` is read twice for it and should be cached or stored.
    """
    out = lines.repartitionByRange(time_col).select(
        "line",
        hour_folder(F.col(time_col)).alias("hour"),
        F.lit(run_id(lines.sparkSession)).alias(RUN_COLUMN),
        F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN),
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour", RUN_COLUMN, BATCH_COLUMN)
        .text(path)
    )


def list_batches(spark: SparkSession, output: str) -> None:
    """Begin the list of completed batches beside ``output``, if there is none yet."""
    if _last_batches(spark, output) is None:
        complete_batch(spark, output, -1)


def complete_batch(spark: SparkSession, output: str, batch_id: int) -> None:
    """Add a batch to the list beside ``output``, once all that belongs to it is written."""
    write_batch(spark.range(1).select(F.current_timestamp().alias("completed_at")), _list_path(output), batch_id)


def _list_path(output: str) -> str:
    return f"{output.rstrip('/')}/{COMPLETE_FOLDER}"


def _last_batches(spark: SparkSession, output: str) -> list[Row] | None:
    """Each run's last completed batch, latest run first; None without a list.

    A run completes its batches in order, so the last one stands for all before it.
    """
    try:
        listed = spark.read.parquet(_list_path(output))
    except AnalysisException:
        return None
    runs = listed.groupBy(RUN_COLUMN).agg(F.max(BATCH_COLUMN).alias("last"), F.max("completed_at").alias("at"))
    return runs.where("last >= 0").orderBy(F.desc("at")).collect()


def _completed(rows: DataFrame, output: str, latest_run: bool = False) -> DataFrame:
    """Rows of completed batches; all rows if ``output`` keeps no list."""
    runs = _last_batches(rows.sparkSession, output)
    if runs is None:
        return rows
    seen = [(F.col(RUN_COLUMN) == run[RUN_COLUMN]) & (F.col(BATCH_COLUMN) <= run["last"]) for run in runs]
    return rows.where(reduce(lambda one, other: one | other, seen[:1] if latest_run else seen, F.lit(False)))


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", output: str | None = None) -> DataFrame:
    """A table written by :func:`write_batch`, without its run and batch columns.

    Batches that are not complete are left out, if the job lists them beside its main ``output`` (``path``
    itself, unless given).
    """
    rows = spark.read.format(fmt).load(path)
    return _completed(rows, output or path).drop(RUN_COLUMN, BATCH_COLUMN)


def read_latest_run(spark: SparkSession, output: str) -> DataFrame:
    """The completed batches of the run that completed one last, with their batch column."""
    return _completed(spark.read.parquet(output), output, latest_run=True).drop(RUN_COLUMN)
