"""The engagement report as a continuous job over the message stream.

Each micro-batch is sorted into arrival order and its running counts are computed like the batch
job; the counts at the end of the previous batch are added, so the totals carry on from batch to
batch and across restarts. The end-of-batch totals are kept in a small table next to the output
(one row per batch). Batches are written into their own partitions, so a replayed batch replaces
its first attempt and every event gets exactly one report row. Event time plays no part: no
event is ever dropped as late.

The two side counters are published as observed metrics named ``engagement_counters`` on every
micro-batch; :class:`CounterTotals` adds them up for a running query. Spark observes only what the
stream itself computes, so a stream that reads the registry for each micro-batch doesn't publish them;
its end-of-batch totals hold the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.utils import AnalysisException

from rillet.plans import decode
from rillet.plans.engagement import (
    ENGAGEMENT_COLUMNS,
    online_delta,
    registration_delta,
    running_counts,
    with_rate,
)
from rillet.sinks.text import (
    BATCH_COLUMN,
    RUN_COLUMN,
    complete_batch,
    list_batches,
    run_id,
    write_batch,
    write_batch_hourly_text,
)
from rillet.sources.kafka import DEFAULT_GROUP, committed_offset_start, next_offsets
from rillet.streaming.common import require_checkpoint, with_trigger
from rillet.streaming.decode import Registry, decoded_batch, decoded_stream

COUNTERS = "engagement_counters"
TOTALS_FOLDER = "_totals"


def _totals_before(spark: SparkSession, totals_path: str, batch_id: int) -> tuple[int, int]:
    """Totals at the end of the batch before ``batch_id`` (0, 0 before a run's first).

    Every batch writes its totals before it completes, so without the previous ones the totals
    table was lost or changed, and the report can't go on.
    """
    if batch_id == 0:
        return 0, 0
    path = f"{totals_path}/{RUN_COLUMN}={run_id(spark)}/{BATCH_COLUMN}={batch_id - 1}"
    try:
        row = spark.read.parquet(path).select("registrations", "online").first()
    except AnalysisException as e:
        raise ValueError(f"the totals of the previous batch are missing: {path}") from e
    return int(row["registrations"]), int(row["online"])


def report_batch(events: DataFrame, registrations0: int, online0: int) -> DataFrame:
    """Report rows of one batch of events, continuing from the given totals."""
    counted = running_counts(events, keep=False)
    carried = counted.withColumns(
        {
            "registrations": F.col("registrations") + F.lit(registrations0),
            "online": F.col("online") + F.lit(online0),
        }
    )
    return with_rate(carried).select(*ENGAGEMENT_COLUMNS, "timestamp")


def _with_counters(decoded: DataFrame) -> DataFrame:
    """Publish the side counters of a stream of decoded messages."""
    is_event = F.col("outcome").isin(*decode.EVENT_TYPES)
    return decoded.observe(
        COUNTERS,
        F.sum(F.when(is_event, registration_delta(F.col("outcome"))).otherwise(0)).alias(
            "registrations_total"
        ),
        F.sum(F.when(is_event, online_delta(F.col("outcome"))).otherwise(0)).alias("online_total"),
    )


def start_engagement_stream(
    messages: DataFrame,
    schemas: Registry,
    output: str,
    checkpoint: str,
    lines_path: str | None = None,
    quarantine_path: str | None = None,
    available_now: bool = False,
    topic: str = decode.PLAYER_TOPIC,
    offsets_path: str | None = None,
    group: str = DEFAULT_GROUP,
) -> StreamingQuery:
    """Start the streaming engagement report.

    Report rows go to ``output`` (Parquet), report lines to hourly text folders under
    ``lines_path`` and rejects to ``quarantine_path``, each batch exactly once; readers that follow the
    list of completed batches beside ``output`` see all of a batch or nothing. The checkpoint
    location is required; the query checkpoints every 10 seconds unless ``available_now``.
    With ``offsets_path``, every completed batch also records ``group``'s next offsets there, in
    the committed-offsets layout (read the current ones with ``latest_commits``), so a fresh job
    can start where this one stopped. Pass a function as ``schemas`` to read the registry for every
    micro-batch, so that schemas registered meanwhile are known.
    """
    require_checkpoint(checkpoint)
    fixed = isinstance(schemas, DataFrame)
    stream = _with_counters(decoded_stream(messages, schemas, topic)) if fixed else messages
    totals_path = f"{output.rstrip('/')}/{TOTALS_FOLDER}"
    list_batches(messages.sparkSession, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch if fixed else decoded_batch(batch, schemas, topic)
        batch.persist()
        try:
            regs0, online0 = _totals_before(spark, totals_path, batch_id)
            rows = report_batch(decode.events_of(batch), regs0, online0).persist()
            write_batch(rows.drop("timestamp"), output, batch_id)
            if lines_path:
                write_batch_hourly_text(rows, lines_path, "timestamp", batch_id)
            if quarantine_path:
                write_batch(decode.rejects_of(batch, with_payload=True), quarantine_path, batch_id)
            sums = decode.events_of(batch).agg(
                F.coalesce(F.sum(registration_delta(F.col("event_type"))), F.lit(0)).alias("r"),
                F.coalesce(F.sum(online_delta(F.col("event_type"))), F.lit(0)).alias("o"),
            ).first()
            end = spark.createDataFrame(
                [(regs0 + int(sums["r"]), online0 + int(sums["o"]))],
                "registrations bigint, online bigint",
            )
            write_batch(end, totals_path, batch_id)
            if offsets_path:
                write_batch(next_offsets(batch, group), offsets_path, batch_id)
            complete_batch(spark, output, batch_id)
            rows.unpersist()
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now).start()


class CounterTotals(StreamingQueryListener):
    """Adds up the per-batch ``engagement_counters`` of running queries.

    The counters live in the application, not in the checkpoint: after a restart they count
    from zero again (the report's own totals do carry on).
    """

    def __init__(self) -> None:
        self.registrations_total = 0
        self.online_total = 0

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(COUNTERS)
        if metrics is not None:
            self.registrations_total += int(metrics["registrations_total"] or 0)
            self.online_total += int(metrics["online_total"] or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def start_engagement_from_commits(
    messages: DataFrame,
    schemas: Registry,
    consumer_offsets: DataFrame,
    output: str,
    checkpoint: str,
    group: str = DEFAULT_GROUP,
    **options,
) -> StreamingQuery:
    """Start a fresh streaming engagement report at a consumer group's committed offsets.

    Records before the group's commit in each partition are skipped, so the running totals
    count from zero at the commit; partitions without a commit are read from the start. The
    commits table is small (one row per partition) and joined by broadcast. ``options`` go to
    :func:`start_engagement_stream` (for example ``offsets_path`` to keep committing).
    """
    unread = committed_offset_start(messages, consumer_offsets, group)
    return start_engagement_stream(unread, schemas, output, checkpoint, group=group, **options)
