"""Tables stored on the way to a result, in a folder that all executors share.

A job that reads its rows several times stores them first, so that what made them runs once. Unlike
Spark's cache, a stored table belongs to the one result it was made for: the same job reads its input
again the next time, and nothing stays in memory or on the executors' disks.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_stored: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("_stored", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor can read.

    A session on one machine may leave it unset and then gets a scratch folder; on a cluster an
    unset folder is an error, as executors cannot see each other's local files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-"))
    return spark.sparkContext.getCheckpointDir()


def _hadoop(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under a new name in the shared folder and read it back.

    Later steps don't compute it again, and a lost executor costs nothing that was written. The files
    go at the end of the surrounding :func:`stored_tables` block, else when the session's JVM ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/rillet-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    files, hadoop_path = _hadoop(spark, path)
    files.deleteOnExit(hadoop_path)
    made = _stored.get()
    if made is not None:
        made.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_tables() -> Iterator[None]:
    """Delete the tables stored inside the block when it ends.

    Write or collect the results that need them within the block:

        with stored_tables():
            engagement_rate_job(messages, schemas).write.parquet(path)
    """
    before = _stored.set([])
    try:
        yield
    finally:
        made = _stored.get() or []
        _stored.reset(before)
        for spark, path in made:
            files, hadoop_path = _hadoop(spark, path)
            files.delete(hadoop_path, True)
