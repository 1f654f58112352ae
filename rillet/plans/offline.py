"""Offline players per sliding event-time window.

Windows are ``[s, s + length)`` for every ``s`` that is a multiple of ``slide`` since the epoch,
so with 20 s every 5 s each event lies in four windows. Events are placed by ``event_time``;
arrival order plays no part.

Two readings of the offline report are offered:

* :func:`offline_count_job` is the report as defined: per player and window one marker if
  the player had an ``OFFLINE`` event there, timed at the window's end minus 1 ms, then the
  markers counted per window of the same kind (so one offline event gives 1, 2, 3, 4, 3, 2, 1);
* :func:`players_with_and_without_offline` counts what the report's label intends: per window,
  the active players with and without an offline event.

Events are not copied to each window they lie in before they are shuffled. A player's events are first
combined per slice of one slide, inside each task and then between tasks, so a player sending a large
share of them costs one row per slice. From slice to slice it then shows which windows the player newly
enters, and these are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import report
from rillet.operators.running import HOT_ROWS, running_aggregates
from rillet.sources.kafka import ARRIVAL_ORDER

LENGTH = "20 seconds"
SLIDE = "5 seconds"
WATERMARK_DELAY = "2 seconds"


def bounds_ms(window_col: str = "window"):
    return (
        F.unix_millis(F.col(f"{window_col}.start")).alias("window_start_ms"),
        F.unix_millis(F.col(f"{window_col}.end")).alias("window_end_ms"),
    )


def _micros(interval: str) -> Column:
    """The length of an interval such as ``20 seconds``; a constant of the plan."""
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {interval}"))


def players_per_window(events: DataFrame, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """Per window with events: ``start`` and ``end`` (microseconds), ``active`` and ``offline`` players.

    ``offline`` counts players with an ``OFFLINE`` event in the window. ``length`` need not be a multiple of
    ``slide``, but must not be less.
    """
    width, step, at = _micros(length), _micros(slide), F.unix_micros("event_time")
    # The windows an event lies in start from `_first` to its own slice.
    first = at - width - F.pmod(at - width, step) + step
    is_offline = F.col("event_type") == "OFFLINE"
    slices = events.groupBy("player_id", (at - F.pmod(at, step)).alias("_slice")).agg(
        F.min(first).alias("_first"), F.min(F.when(is_offline, first)).alias("_first_offline")
    )
    earlier = Window.partitionBy("player_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offline_slice = F.when(F.col("_first_offline").isNotNull(), F.col("_slice"))
    # Windows up to the player's last slice have counted it already.
    entered = slices.select(
        "_slice",
        "_first",
        F.greatest("_first", F.max("_slice").over(earlier) + step).alias("_active_from"),
        F.when(
            F.col("_first_offline").isNotNull(),
            F.greatest("_first_offline", F.max(offline_slice).over(earlier) + step),
        ).alias("_offline_from"),
    )
    spread = entered.withColumn("start", F.explode(F.sequence("_first", "_slice", step)))
    counted = lambda begin: F.count_if(F.col("start") >= F.col(begin))
    windows = spread.groupBy("start").agg(counted("_active_from").alias("active"), counted("_offline_from").alias("offline"))
    return windows.select("start", (F.col("start") + width).alias("end"), "active", "offline")


def with_offline_line(counted: DataFrame) -> DataFrame:
    return counted.withColumn(
        "line",
        report.offline_window_line(
            F.col("window_start_ms"), F.col("window_end_ms"), F.col("n")
        ),
    )


def offline_count_job(events: DataFrame, length: str = LENGTH, slide: str = SLIDE) -> DataFrame:
    """``window_start_ms, window_end_ms, n, line``: the chained marker count per window.

    Only ``OFFLINE`` events give markers, so only they are grouped; a stream groups all events, as
    each moves its watermark.
    """
    per_window = players_per_window(events.where(F.col("event_type") == "OFFLINE"), length, slide)
    markers = per_window.select(
        F.timestamp_micros(F.col("end") - 1000).alias("marker_time"), F.col("offline").alias("players")
    )
    counted = markers.groupBy(F.window("marker_time", length, slide).alias("window")).agg(F.sum("players").alias("n"))
    return with_offline_line(counted.select(*bounds_ms(), "n"))


def players_with_and_without_offline(
    events: DataFrame, length: str = LENGTH, slide: str = SLIDE
) -> DataFrame:
    """Per window: active players with an ``OFFLINE`` event and active players without one."""
    return players_per_window(events, length, slide).select(
        F.expr("start div 1000").alias("window_start_ms"),
        F.expr("end div 1000").alias("window_end_ms"),
        F.col("offline").alias("players_with_offline"),
        (F.col("active") - F.col("offline")).alias("players_without_offline"),
    )


def late_events(
    events: DataFrame,
    delay_ms: int = 2000,
    length_ms: int = 20_000,
    slide_ms: int = 5_000,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Events that arrive too late for the watermark, and how many of their windows had closed.

    The watermark an event meets is the largest ``event_time`` among the events that arrived
    strictly before it, minus ``delay_ms``, as if it advanced after every event. A window is
    closed for the event when its end is at or before that watermark. Columns: ``partition,
    offset, event_time, watermark, closed_windows``; only events with a closed window.
    """
    seen = running_aggregates(
        events.select(*ARRIVAL_ORDER, "event_time"),
        ARRIVAL_ORDER,
        {"_max_before": F.unix_millis("event_time")},
        how="max",
        include_current=False,
        hot_rows=hot_rows,
    )
    per_event = length_ms // slide_ms
    watermark_ms = F.col("_max_before") - delay_ms
    first_start = F.floor(F.unix_millis("event_time") / slide_ms) * slide_ms
    # Windows start at first_start - j * slide for j = 0 .. per_event - 1 and end length later;
    # the ones with end <= watermark are those with j >= (first_start + length - watermark) / slide.
    open_from = F.ceil((first_start + length_ms - watermark_ms) / slide_ms)
    closed = F.least(F.greatest(F.lit(per_event) - open_from, F.lit(0)), F.lit(per_event))
    out = seen.select(
        "partition",
        "offset",
        "event_time",
        F.timestamp_millis(watermark_ms).alias("watermark"),
        closed.cast("int").alias("closed_windows"),
    )
    return out.where(F.col("closed_windows") >= 1)


def event_time_skew(events: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """Per Kafka partition: how event times sit against broker times, to size the watermark.

    ``ahead`` counts events whose event time is after their broker time (producer clock skew),
    ``behind_over_delay`` those more than ``delay_ms`` before it; ``max_ahead_ms`` and
    ``max_behind_ms`` are the largest gaps each way (0 when none). A grouped aggregate over the
    decoded events, combined inside each task before the shuffle.
    """
    gap = F.unix_millis("timestamp") - F.unix_millis("event_time")
    per_partition = events.groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(gap < 0).alias("ahead"),
        F.count_if(gap > delay_ms).alias("behind_over_delay"),
        F.coalesce(F.max(F.when(gap < 0, -gap)), F.lit(0)).alias("max_ahead_ms"),
        F.coalesce(F.max(F.when(gap > 0, gap)), F.lit(0)).alias("max_behind_ms"),
    )
    return per_partition
