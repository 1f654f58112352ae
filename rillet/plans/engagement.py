"""Engagement report: running registration and online counts after every player event.

Each event moves two counters: ``REGISTERED`` adds one registration, ``ONLINE`` adds one online
player and ``OFFLINE`` removes one. After every event, in arrival order (broker time, then
partition, then offset), the report gives both running counts and the online-to-registered rate.
Events count as they come: players are not deduplicated and ``online`` may go negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import report
from rillet.operators.running import HOT_ROWS, running_sums
from rillet.plans import decode
from rillet.sources.kafka import ARRIVAL_ORDER, DEFAULT_GROUP, committed_offset_start

ENGAGEMENT_COLUMNS = ("partition", "offset", "registrations", "online", "rate_pct", "line")


def registration_delta(event_type: Column) -> Column:
    """+1 for a registration, else 0."""
    return F.when(event_type == "REGISTERED", F.lit(1)).otherwise(F.lit(0))


def online_delta(event_type: Column) -> Column:
    """+1 for going online, -1 for going offline, else 0."""
    return (
        F.when(event_type == "ONLINE", F.lit(1))
        .when(event_type == "OFFLINE", F.lit(-1))
        .otherwise(F.lit(0))
    )


def with_rate(df: DataFrame) -> DataFrame:
    """Add ``rate_pct`` and the report ``line`` from ``registrations`` and ``online``."""
    regs, online = F.col("registrations"), F.col("online")
    rated = df.withColumn("rate_pct", report.engagement_rate(regs, online))
    return rated.withColumn("line", report.engagement_line(regs, online, F.col("rate_pct")))


def running_counts(
    events: DataFrame,
    partition_by: tuple[str, ...] = (),
    hot_rows: int = HOT_ROWS,
    keep: bool = True,
) -> DataFrame:
    """Add ``registrations`` and ``online``: the counts up to and including each event.

    Counts are kept per ``partition_by`` key when given. ``keep`` is false for events that are
    cached already.
    """
    return running_sums(
        events,
        ARRIVAL_ORDER,
        {
            "registrations": registration_delta(F.col("event_type")),
            "online": online_delta(F.col("event_type")),
        },
        partition_by=partition_by,
        hot_rows=hot_rows,
        keep=keep,
    )


def engagement_report(events: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """One report row per event: ``partition, offset, registrations, online, rate_pct, line``.

    ``rate_pct`` is ``online / registrations * 100`` and NULL before the first registration; the
    line then shows ``NaN``, ``Infinity`` or ``-Infinity`` as the division printed.
    """
    needed = events.select(*ARRIVAL_ORDER, "event_type")
    counted = running_counts(needed, hot_rows=hot_rows)
    return with_rate(counted).select(*ENGAGEMENT_COLUMNS, "timestamp")


def engagement_rate_job(
    messages: DataFrame,
    schemas: DataFrame,
    topic: str = decode.PLAYER_TOPIC,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Decode the player topic and report the running engagement after every event."""
    events = decode.decode_player_events(messages, schemas, topic)
    return engagement_report(events, hot_rows).drop("timestamp")


def observed_counters(events: DataFrame) -> DataFrame:
    """Final values of the two side counters over all events (independent of order).

    ``registrations_total`` counts ``REGISTERED`` events; ``online_total`` is ``ONLINE`` minus
    ``OFFLINE`` events. A plain aggregate, so it is computed in parallel and combined.
    """
    return events.agg(
        F.coalesce(F.sum(registration_delta(F.col("event_type"))), F.lit(0))
        .cast("bigint")
        .alias("registrations_total"),
        F.coalesce(F.sum(online_delta(F.col("event_type"))), F.lit(0))
        .cast("bigint")
        .alias("online_total"),
    )


def hourly_engagement_snapshot(events: DataFrame) -> DataFrame:
    """The running counts as they stand at the end of each hour of broker time.

    One row per hour with events: ``hour_start``, ``events`` in the hour, and the
    ``registrations``, ``online`` and ``rate_pct`` after the hour's last event in arrival order.
    Arrival order starts with the broker time, so the counts at the end of an hour are the
    sums over every hour up to it: an hourly aggregate (combined inside each task before the
    shuffle) and a running sum over one row per hour; no per-event ordering is needed.
    """
    # Hours of UTC, from epoch seconds, whatever the session time zone.
    hour_start = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    hourly = events.groupBy(hour_start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(registration_delta(F.col("event_type"))).alias("_regs"),
        F.sum(online_delta(F.col("event_type"))).alias("_online"),
    )
    upto = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = hourly.select(
        "hour_start",
        "events",
        F.sum("_regs").over(upto).alias("registrations"),
        F.sum("_online").over(upto).alias("online"),
    )
    return totals.withColumn(
        "rate_pct", report.engagement_rate(F.col("registrations"), F.col("online"))
    )


def player_running_online(events: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per player, the running counts after each of that player's events in arrival order."""
    needed = events.select(*ARRIVAL_ORDER, "event_type", "player_id")
    counted = running_counts(needed, ("player_id",), hot_rows)
    return counted.select("partition", "offset", "player_id", "registrations", "online")


def engagement_from_committed_offsets(
    messages: DataFrame,
    schemas: DataFrame,
    consumer_offsets: DataFrame,
    group: str = DEFAULT_GROUP,
    topic: str = decode.PLAYER_TOPIC,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """A fresh engagement report that starts at a consumer group's committed offsets.

    Only the records the group has not consumed yet are decoded and counted, so the running
    counts begin again at zero. A group without commits reads from the earliest offset.
    """
    unread = committed_offset_start(messages, consumer_offsets, group, topic)
    events = decode.decode_player_events(unread, schemas, topic)
    return engagement_report(events, hot_rows).drop("timestamp")
