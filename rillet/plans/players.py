"""Reports that follow each player's state: players registered and online, sessions, peaks and retention.

What a player was before an event is a running maximum over that player's earlier events, from
:mod:`rillet.operators.running`, so a player sending a large share of all events is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions import report
from rillet.operators.running import HOT_ROWS, running_aggregates, running_sums
from rillet.sources.kafka import ARRIVAL_ORDER
from rillet.storage import store

# Per player, events count in order of event time; ties in arrival order.
SESSION_ORDER = ("event_time", *ARRIVAL_ORDER)
# Microseconds of an hour.
HOUR = 3_600_000_000


def with_state_before(events: DataFrame, order_by: Sequence[str], hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add ``was_registered`` and ``was_online``: the player's state just before each event."""
    kind = F.col("event_type")
    before = running_aggregates(
        events,
        order_by,
        {
            "was_registered": kind == "REGISTERED",
            "_latest": F.when(kind != "REGISTERED", F.struct(*order_by, (kind == "ONLINE").alias("online"))),
        },
        how="max",
        include_current=False,
        partition_by=("player_id",),
        hot_rows=hot_rows,
    )
    state = {"was_registered": F.col("was_registered"), "was_online": F.col("_latest.online")}
    return before.withColumns({name: F.coalesce(c, F.lit(False)) for name, c in state.items()}).drop("_latest")


def engagement_by_players(events: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """After every event in arrival order: players registered, players online and the rate.

    Columns: ``partition, offset, registered_players, online_players, rate_pct``. A player counts
    once however often it registers or comes online; the rate is NULL before the first registration.
    """
    known = with_state_before(events.select(*ARRIVAL_ORDER, "event_type", "player_id"), ARRIVAL_ORDER, hot_rows)
    kind = F.col("event_type")
    counted = running_sums(
        known,
        ARRIVAL_ORDER,
        {
            "registered_players": ((kind == "REGISTERED") & ~F.col("was_registered")).cast("int"),
            "online_players": F.when((kind == "ONLINE") & ~F.col("was_online"), 1)
            .when((kind == "OFFLINE") & F.col("was_online"), -1)
            .otherwise(0),
        },
        hot_rows=hot_rows,
    )
    rate = report.engagement_rate(F.col("registered_players"), F.col("online_players"))
    return counted.select("partition", "offset", "registered_players", "online_players", rate.alias("rate_pct"))


def player_sessions(events: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Sessions of every player: ``player_id, session_no, started_at, ended_at``.

    A session starts when a player who is not online comes online, and ends with the player's next
    ``OFFLINE`` event; ``ended_at`` is NULL while it is open. Other events change nothing.
    """
    moves = events.where("event_type != 'REGISTERED'").select(*SESSION_ORDER, "event_type", "player_id")
    online = F.col("event_type") == "ONLINE"
    changes = with_state_before(moves, SESSION_ORDER, hot_rows).where(online != F.col("was_online"))
    # Changes alternate, so the one that ends a session has the same number as the one that starts it.
    numbered = running_sums(
        changes, SESSION_ORDER, {"session_no": online.cast("int")}, partition_by=("player_id",), hot_rows=hot_rows
    )
    return numbered.groupBy("player_id", "session_no").agg(
        F.min(F.when(online, F.col("event_time"))).alias("started_at"),
        F.max(F.when(~online, F.col("event_time"))).alias("ended_at"),
    )


def peak_players_online(events: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Per hour: most players online at once, when that was first so, and the average over the hour.

    Columns: ``hour_start, peak_players, peak_at, average_players``, for every hour (UTC) from the first
    session's to the last event's. Players are online from a session's start until just before its end; open
    sessions last to the end, and sessions without length don't count. Changes are summed per instant
    first. Event times are whole milliseconds, so no hour has more than 3.6 million instants to put in order.
    """
    events = store(events.select(*SESSION_ORDER, "event_type", "player_id"), "player-events")
    sessions = player_sessions(events, hot_rows).where("ended_at IS NULL OR ended_at > started_at")
    moves = F.array(
        F.struct(F.unix_micros("started_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_micros("ended_at").alias("at"), F.lit(-1).alias("change")),
    )
    moves = sessions.select(F.inline(moves)).where("at IS NOT NULL")
    changes = store(moves.groupBy("at").agg(F.sum("change").alias("change")), "online-changes")
    first, last = changes.agg(F.min("at")).first()[0], events.agg(F.unix_micros(F.max("event_time"))).first()[0]
    hours = range(0) if first is None else range(first // HOUR, last // HOUR + 1)
    starts = events.sparkSession.range(hours.start, hours.stop).select((F.col("id") * HOUR).alias("at"), F.lit(0).alias("change"))
    instants = changes.unionByName(starts).groupBy("at").agg(F.sum("change").alias("change"))
    instants = instants.withColumn("hour", F.col("at") - F.pmod("at", F.lit(HOUR)))
    # One row per hour, so a single task can add them up.
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = instants.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = carried.select("hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    in_hour = Window.partitionBy("hour").orderBy("at")
    online = instants.join(carried, "hour").select(
        "hour",
        "at",
        (F.col("carried") + F.sum("change").over(in_hour)).alias("online"),
        (F.coalesce(F.lead("at").over(in_hour), F.col("hour") + HOUR) - F.col("at")).alias("lasts"),
    )
    peak = F.max(F.struct("online", (-F.col("at")).alias("earlier")))
    hourly = online.groupBy("hour").agg(peak.alias("peak"), (F.sum(F.col("online") * F.col("lasts")) / HOUR).alias("average_players"))
    return hourly.select(
        F.timestamp_micros("hour").alias("hour_start"),
        F.col("peak.online").alias("peak_players"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"),
        "average_players",
    )


def registration_retention(events: DataFrame) -> DataFrame:
    """Of the players who registered on each day, how many came online on that day and every later one.

    Columns: ``cohort_day, day_no, players, active, rate_pct``, up to the last day (UTC) of any event. A
    player belongs to the day of its first registration. Events are combined per player and day before
    anything else, so a player is at most one row a day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    seen = lambda kind: F.bool_or(F.col("event_type") == kind)
    days = events.groupBy("player_id", day.alias("day")).agg(seen("REGISTERED").alias("registered"), seen("ONLINE").alias("online"))
    days = store(days, "player-days")
    last = F.lit(days.agg(F.max("day")).first()[0]).cast("date")
    cohort = F.min(F.when(F.col("registered"), F.col("day"))).over(Window.partitionBy("player_id"))
    days = days.withColumn("cohort_day", cohort).where("day >= cohort_day").withColumn("day_no", F.date_diff("day", "cohort_day"))
    found = days.groupBy("cohort_day", "day_no").agg(F.count_if("online").alias("active"), F.count("*").alias("seen"))
    # Every player of a cohort has a row on the cohort's own day.
    cohorts = found.where("day_no = 0").select("cohort_day", F.col("seen").alias("players"))
    every_day = cohorts.withColumn("day_no", F.explode(F.sequence(F.lit(0), F.date_diff(last, "cohort_day"))))
    active = F.coalesce("active", F.lit(0).cast("bigint"))
    return every_day.join(found.drop("seen"), ["cohort_day", "day_no"], "left").select(
        "cohort_day", "day_no", "players", active.alias("active"), (active / F.col("players") * 100.0).alias("rate_pct")
    )


def player_status(events: DataFrame) -> DataFrame:
    """Every player's current state: ``player_id, registered_at, online, status_since, last_event_at, events``.

    The latest ``ONLINE`` or ``OFFLINE`` event by event time counts, of equal times the one that arrived
    last. No column depends on the order in which events are read, so the same holds for a stream.
    """
    kind = F.col("event_type")
    latest = F.max(F.when(kind != "REGISTERED", F.struct(*SESSION_ORDER, (kind == "ONLINE").alias("online"))))
    known = events.groupBy("player_id").agg(
        F.min(F.when(kind == "REGISTERED", F.col("event_time"))).alias("registered_at"),
        latest.alias("latest"),
        F.max("event_time").alias("last_event_at"),
        F.count("*").alias("events"),
    )
    return known.select(
        "player_id",
        "registered_at",
        F.coalesce("latest.online", F.lit(False)).alias("online"),
        F.col("latest.event_time").alias("status_since"),
        "last_event_at",
        "events",
    )
