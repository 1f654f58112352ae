"""Word counts over text files and over a stream of arrived lines.

Text comes in as whole files (path and content) or as single lines with their arrival time.
Every job splits with :mod:`rillet.functions.text`, so they all see the same lines and words.
Counting is a grouped count, which Spark combines inside each task before the shuffle, so very
common words cost no more than rare ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions import report
from rillet.functions.text import split_lines, split_words, strip_one_cr
from rillet.storage import store

WINDOW = "20 seconds"


def text_scan(text_files: DataFrame) -> DataFrame:
    """One row per line of each file: ``path``, ``line_no`` (from 1), ``line``."""
    lines = text_files.select("path", F.posexplode(split_lines(F.col("content"))).alias("pos", "line"))
    return lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def text_files_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as one row: ``path``, ``modified_at``, ``content`` (UTF-8).

    The rows have the layout of a text-files table, so every word job runs on a folder the same
    way; the file's bytes are kept as they are (a byte-order mark included).
    """
    raw = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every file under ``folder`` as UTF-8 text, split at LF with one CR removed.

    Large files are split across tasks by Spark's text reader, so this scales to very big
    files; it does not number lines, and the reader drops a byte-order mark at a file's start
    (see :func:`text_scan_folder` and :func:`word_count_folder`).
    """
    raw = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return raw.select(F.col("_metadata.file_path").alias("path"), strip_one_cr(F.col("value")).alias("line"))


def text_scan_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, line`` of every file under ``folder``, as :func:`text_scan` gives them for whole files.

    Large files are read in blocks by many tasks. Each task numbers the lines of its blocks as it reads them,
    and the lines of a file's earlier blocks are added up and joined back, one row per block. The lines are
    stored once, so all steps see the same blocks. A byte-order mark at a file's start, which the reader drops,
    is put back (in uncompressed files; it shows in their sizes).
    """
    raw = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = store(raw, "lines")
    blocks = lines.groupBy("path", "block").agg(
        F.min("place").alias("first_place"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.first("size").alias("size"),
    )
    file = Window.partitionBy("path")
    earlier = file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # With one line end per line, the mark's three bytes remain, or two if the last line has no end.
    marked = (F.col("size") - F.sum("bytes").over(file)).isin(2, 3)
    blocks = store(
        blocks.select("path", "block", "first_place", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), marked.alias("marked")),
        "blocks",
    )
    line_no = F.col("before") + F.col("place") - F.col("first_place") + 1
    line = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    numbered = lines.drop("size").join(blocks, ["path", "block"])
    numbered = numbered.select("path", line_no.alias("line_no"), strip_one_cr(line).alias("line"))
    # The reader finds no line in a file that holds a mark alone.
    short = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).where("length = 3")
    only_mark = short.where(F.col("content") == F.lit("\ufeff").cast("binary"))
    line_one = (F.lit(1).cast("bigint").alias("line_no"), F.lit("\ufeff").alias("line"))
    return numbered.union(only_mark.select(F.col("_metadata.file_path").alias("path"), *line_one))


def marked_first_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``line`` of every uncompressed file under ``folder`` that starts with a byte-order mark.

    The text reader drops that mark, which shows in the sizes: the file is three bytes longer than its
    lines with one line end each (two, if the last line has none).
    """
    raw = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        # Ids grow within a block, and the first line lies in the first one.
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"),
        "value",
    )
    files = raw.groupBy("path").agg(
        (F.first("size") - F.sum(F.octet_length("value") + 1)).alias("more"), F.min_by("value", "place").alias("line")
    )
    return files.where("more >= 2").select(strip_one_cr(F.col("line")).alias("line"))


def word_count_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``word, n`` over all text files under ``folder``, each of which may be read by many tasks.

    The words are those of :func:`word_count_job` on the same files: a byte-order mark at a file's
    start is part of the first word.
    """
    first = F.get(split_words(F.col("line")), F.lit(0))
    change = F.inline(F.array(F.struct(first, F.lit(-1)), F.struct(F.concat(F.lit("\ufeff"), first), F.lit(1))))
    changes = marked_first_lines(spark, folder).select(change.alias("word", "n"))
    counts = word_count(read_text_folder(spark, folder)).union(changes)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per word: ``path``, ``line_no``, ``token_no`` (from 1), ``token``."""
    tokens = lines.select(
        "path", "line_no", F.posexplode(split_words(F.col("line"))).alias("pos", "token")
    )
    return tokens.select(
        "path", "line_no", (F.col("pos") + 1).cast("bigint").alias("token_no"), "token"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` over all lines (a ``line`` column); equal words compare by code points."""
    words = lines.select(F.explode(split_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_job(text_files: DataFrame) -> DataFrame:
    """Count every word over a table of whole text files."""
    return word_count(text_scan(text_files))


def word_count_per_file(text_files: DataFrame) -> DataFrame:
    """``path, word, n``: word counts kept apart per file."""
    words = text_scan(text_files).select(
        "path", F.explode(split_words(F.col("line"))).alias("word")
    )
    return words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def arrived_words(arrived: DataFrame) -> DataFrame:
    """Words of arrived lines with their ``arrival_time`` (one trailing CR removed first)."""
    return arrived.select(
        "arrival_time", F.explode(split_words(strip_one_cr(F.col("line")))).alias("word")
    )


def windowed_word_count(arrived: DataFrame, window: str = WINDOW) -> DataFrame:
    """Words per tumbling window of arrival time, with one report line per word and window.

    Columns: ``word, window_start_ms, window_end_ms, n, line``. Works on streams too (with a
    watermark on ``arrival_time`` set by the caller).
    """
    counted = arrived_words(arrived).groupBy(
        "word", F.window("arrival_time", window).alias("window")
    ).agg(F.count(F.lit(1)).alias("n"))
    return with_window_line(counted)


def with_window_line(counted: DataFrame) -> DataFrame:
    start = F.unix_millis(F.col("window.start"))
    end = F.unix_millis(F.col("window.end"))
    out = counted.select(
        "word", start.alias("window_start_ms"), end.alias("window_end_ms"), "n"
    )
    return out.withColumn(
        "line",
        report.word_window_line(
            F.col("word"), F.col("window_start_ms"), F.col("window_end_ms"), F.col("n")
        ),
    )
