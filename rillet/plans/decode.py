"""Decode schema-registry framed Avro messages of the player topic.

A message value is byte 0 (always 0), a 4-byte big-endian schema id, then one Avro binary record
written with that registry schema. The registry is small and fixed, so it is parsed once with
``from_json`` into a catalog and broadcast to the messages. The header checks, the schema lookup,
routing and id validation are Spark expressions; the record body is walked field by field in
Arrow batches. Fields are read by name, so schemas that reorder fields or add new ones decode the
same way.

Each message of the topic gets exactly one outcome:

* an event type (``REGISTERED``, ``ONLINE``, ``OFFLINE``) when it becomes an event;
* a reject reason, the first that applies, in this order: ``null_value``, ``bad_frame``,
  ``unknown_schema``, ``bad_body``, ``missing_event_time``, ``bad_player_id``;
* ``null_player_id`` or ``unmapped_name`` when it is dropped silently.

All checks come before routing by record name: an unrelated record with a malformed player id is
a reject, not a silent drop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import avro
from rillet.functions.avro_body import body_decoder
from rillet.functions.ids import is_valid_player_id, normalize_player_id

# The player topic the jobs read by default.
PLAYER_TOPIC = "game.server.events.v1"
# The topic of the players' own programs, whose records may be nested.
CLIENT_TOPIC = "game.client.events.v1"

# Record names (without namespace) that become events, and the event type of each.
EVENT_TYPE_BY_RECORD = {
    "PlayerRegistered": "REGISTERED",
    "PlayerOnline": "ONLINE",
    "PlayerOffline": "OFFLINE",
}
EVENT_TYPES = tuple(EVENT_TYPE_BY_RECORD.values())

# Reject reasons in the order they are checked.
REJECT_REASONS = (
    "null_value",
    "bad_frame",
    "unknown_schema",
    "bad_body",
    "missing_event_time",
    "bad_player_id",
)
# Outcomes of messages that are dropped without being rejected.
DROP_OUTCOMES = ("null_player_id", "unmapped_name")

# A registry larger than this is an error, as it is brought to the driver and broadcast.
BROADCAST_SCHEMA_LIMIT = 100_000

_SCHEMA_JSON = (
    "struct<name: string, namespace: string, fields: array<struct<name: string, type: string>>>"
)


def _event_type_of(record_name: Column) -> Column:
    expr = None
    for name, event_type in EVENT_TYPE_BY_RECORD.items():
        expr = (F.when if expr is None else expr.when)(record_name == name, F.lit(event_type))
    return expr


def schema_catalog(schemas: DataFrame) -> DataFrame:
    """Parse the schema registry into the facts decoding needs.

    One row per registry row: ``schema_id``, ``record_name`` (name without namespace),
    ``namespace`` (from the dotted name, else the namespace attribute; NULL if none),
    ``field_names`` in writer order, ``event_type`` the record maps to (NULL if none),
    ``has_event_time`` (a long ``eventTime`` field exists, logical type or not) and
    ``player_id_nullable`` (``playerId`` is a union that includes null).
    """
    registered = F.col("registered_at") if "registered_at" in schemas.columns else F.lit(None).cast("timestamp")
    parsed = schemas.select(
        "schema_id", "schema_json", registered.alias("registered_at"), F.from_json("schema_json", _SCHEMA_JSON).alias("s")
    )
    full_name = F.col("s.name")
    dotted = full_name.contains(".")
    record_name = F.element_at(F.split(full_name, r"\."), -1)
    namespace = F.when(dotted, F.regexp_extract(full_name, r"^(.*)\.[^.]*$", 1)).otherwise(
        F.nullif(F.col("s.namespace"), F.lit(""))
    )
    def field(f: Column) -> Column:
        spec = avro.field_spec(f["type"])
        return F.struct(
            f["name"].alias("name"),
            spec["is_union"].alias("is_union"),
            spec["branches"].alias("branches"),
        )

    fields = F.transform(
        F.coalesce(F.col("s.fields"), F.array().cast("array<struct<name:string,type:string>>")),
        field,
    )
    out = parsed.select(
        "schema_id",
        "schema_json",
        "registered_at",
        record_name.alias("record_name"),
        namespace.alias("namespace"),
        fields.alias("fields"),
    )
    is_event_time = F.transform(
        "fields",
        lambda f: (f["name"] == "eventTime") & F.exists(f["branches"], lambda b: b == "long"),
    )
    is_player_id = F.transform("fields", lambda f: f["name"] == "playerId")
    et_pos = F.array_position(is_event_time, True)
    pid_pos = F.array_position(is_player_id, True)
    return out.select(
        "schema_id",
        "record_name",
        "namespace",
        F.transform("fields", lambda f: f["name"]).alias("field_names"),
        _event_type_of(F.col("record_name")).alias("event_type"),
        (et_pos > 0).alias("has_event_time"),
        F.exists(
            "fields",
            lambda f: (f["name"] == "playerId")
            & f["is_union"]
            & F.exists(f["branches"], lambda b: b == "null"),
        ).alias("player_id_nullable"),
        F.col("fields").alias("decode_fields"),
        F.when(et_pos > 0, (et_pos - 1).cast("int")).alias("event_time_field"),
        F.when(pid_pos > 0, (pid_pos - 1).cast("int")).alias("player_id_field"),
        "schema_json",
        "registered_at",
    )


CATALOG_COLUMNS = (
    "schema_id",
    "record_name",
    "namespace",
    "field_names",
    "event_type",
    "has_event_time",
    "player_id_nullable",
)


def _programs(catalog: DataFrame):
    """The registry's field programs, keyed by schema id, for the body walker.

    The registry is metadata with a fixed, small number of rows; its size is checked before it
    is brought to the driver and shipped with the decoding function.
    """
    rows = (
        catalog.select("schema_id", "decode_fields", "event_time_field", "player_id_field", "schema_json")
        .limit(BROADCAST_SCHEMA_LIMIT + 1)
        .collect()
    )
    if len(rows) > BROADCAST_SCHEMA_LIMIT:
        raise ValueError(f"schema registry has more than {BROADCAST_SCHEMA_LIMIT} rows")
    programs = {
        r["schema_id"]: [(f["is_union"], list(f["branches"])) for f in r["decode_fields"]]
        for r in rows
        if r["schema_id"] is not None
    }
    et = {r["schema_id"]: r["event_time_field"] for r in rows}
    pid = {r["schema_id"]: r["player_id_field"] for r in rows}
    return programs, et, pid, {r["schema_id"]: r["schema_json"] for r in rows}


def text_field(catalog: DataFrame, name: str):
    """A function of (value, schema_id) columns giving the string field ``name`` of a complete record.

    It is NULL where the field is null, or the schema has no such string field.
    """
    programs, _, _, schemas = _programs(catalog)
    places = catalog.select("schema_id", F.array_position("field_names", name).alias("place")).where("place > 0").collect()
    # The walker cuts out one text per record, by default the player id.
    walk_body = body_decoder(programs, {}, {r["schema_id"]: r["place"] - 1 for r in places}, schemas)
    return lambda value, schema_id: walk_body(value, schema_id)["raw_pid"]


def decode_messages(
    messages: DataFrame,
    catalog: DataFrame,
    topic: str | None = PLAYER_TOPIC,
    events_only: bool = False,
) -> DataFrame:
    """Decode every message of ``topic`` and give each exactly one outcome.

    Returns the message's ``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``
    and ``timestampType`` columns plus ``schema_id``, ``record_name``, ``raw_player_id`` (the
    ``playerId`` text as written), ``event_time``, ``event_type``, ``player_id`` (canonical),
    ``outcome``, ``reason`` (the reject reason, NULL unless rejected) and ``event_time_ms``.

    Where the registry has ``registered_at`` times, a message knows only schemas that were registered by
    its own ``timestamp``. The registry is joined by broadcast (it is small and its size is checked). Works on
    streaming input as well.

    With ``events_only`` only messages that can become events (a valid frame of a schema whose
    record name maps to an event type) are decoded; the others, such as long chat records, are
    left out before their bodies travel to the walker. The events are the same either way.
    """
    if topic is not None:
        messages = messages.where(F.col("topic") == topic)
    walk_body = body_decoder(*_programs(catalog))
    slim = catalog.select(
        F.col("schema_id").alias("_sid"),
        "record_name",
        F.col("event_type").alias("_mapped_type"),
        F.col("registered_at").alias("_registered_at"),
    )
    framed = messages.withColumns(
        {
            "schema_id": avro.frame_schema_id(F.col("value")),
            "_frame_ok": avro.frame_is_valid(F.col("value")),
        }
    )
    joined = framed.join(F.broadcast(slim), framed["schema_id"] == slim["_sid"], "left")
    registered = F.coalesce(F.col("_registered_at") <= F.col("timestamp"), F.lit(True))
    joined = joined.withColumn("_sid", F.when(registered, F.col("_sid")))
    if events_only:
        joined = joined.where(F.col("_frame_ok") & F.col("_mapped_type").isNotNull())
    # Only framed messages of a known schema travel to the body walker.
    walkable = F.when(F.col("_frame_ok") & F.col("_sid").isNotNull(), F.col("value"))
    walked = joined.withColumn("_body", walk_body(walkable, F.col("schema_id")))
    decoded = walked.withColumns(
        {
            "_body_ok": F.col("_body.body_ok"),
            "_event_ms": _in_timestamp_range(F.col("_body.event_ms")),
            "raw_player_id": F.col("_body.raw_pid"),
            "_pid_present": F.col("_body.pid_present"),
        }
    )
    valid_pid = F.coalesce(is_valid_player_id(F.col("raw_player_id")), F.lit(False))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_frame_ok"), F.lit("bad_frame"))
        .when(F.col("_sid").isNull(), F.lit("unknown_schema"))
        .when(~F.col("_body_ok"), F.lit("bad_body"))
        .when(F.col("_event_ms").isNull(), F.lit("missing_event_time"))
        .when(F.col("_pid_present") & ~valid_pid, F.lit("bad_player_id"))
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.col("_pid_present"), F.lit("null_player_id"))
        .when(F.col("_mapped_type").isNull(), F.lit("unmapped_name"))
        .otherwise(F.col("_mapped_type"))
    )
    is_event = F.col("outcome").isin(*EVENT_TYPES)
    with_reason = decoded.withColumn("reason", reason).withColumn("outcome", outcome)
    return with_reason.select(
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
        "schema_id",
        "record_name",
        "raw_player_id",
        F.when(is_event, F.timestamp_millis(F.col("_event_ms"))).alias("event_time"),
        F.when(is_event, F.col("outcome")).alias("event_type"),
        F.when(is_event, normalize_player_id(F.col("raw_player_id"))).alias("player_id"),
        "outcome",
        "reason",
        F.col("_event_ms").alias("event_time_ms"),
    )


# Largest |epoch ms| a Spark timestamp (microseconds in a long) can hold.
_MAX_EPOCH_MS = (2**63 - 1) // 1000


def _in_timestamp_range(ms: Column) -> Column:
    """The value where it fits a timestamp; NULL (so "missing") where it cannot be one."""
    return F.when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), ms)


EVENT_COLUMNS = ("partition", "offset", "timestamp", "event_time", "event_type", "player_id")
REJECT_COLUMNS = ("partition", "offset", "schema_id", "reason")


def events_of(decoded: DataFrame) -> DataFrame:
    """The messages that became player events, in the events-table layout."""
    return decoded.where(F.col("outcome").isin(*EVENT_TYPES)).select(*EVENT_COLUMNS)


def rejects_of(decoded: DataFrame, with_payload: bool = False) -> DataFrame:
    """The rejected messages with their reason; ``with_payload`` keeps the raw key and value."""
    extra = ("key", "value") if with_payload else ()
    return decoded.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, *extra)


def check_quarantine(quarantine: DataFrame, messages: DataFrame, topic: str = PLAYER_TOPIC) -> DataFrame:
    """The rows of a quarantine table, failing if one's raw key or value is not its message's."""
    origin = messages.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("key").alias("_key"), F.col("value").alias("_value"), F.lit(True).alias("_found")
    )
    same = F.col("_found") & F.col("key").eqNullSafe(F.col("_key")) & F.col("value").eqNullSafe(F.col("_value"))
    failure = F.raise_error(F.concat_ws(" ", F.lit("quarantined payload differs from message"), "partition", "offset"))
    joined = quarantine.join(origin, ["partition", "offset"], "left")
    return joined.where(F.when(F.coalesce(same, F.lit(False)), F.lit(True)).otherwise(failure.cast("boolean"))).select(
        *REJECT_COLUMNS, "key", "value"
    )


def fail_on_rejects(decoded: DataFrame) -> DataFrame:
    """The decoded messages, failing the job at the first rejected one (strict mode)."""
    failure = F.raise_error(
        F.concat(
            F.lit("rejected message: partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
    )
    return decoded.where(F.when(F.col("reason").isNotNull(), failure).isNull())


def decode_player_events(
    messages: DataFrame,
    schemas: DataFrame,
    topic: str = PLAYER_TOPIC,
    strict: bool = False,
) -> DataFrame:
    """Typed player events from the framed Avro messages of ``topic``.

    Columns: ``partition``, ``offset``, ``timestamp`` (broker time), ``event_time`` (the record's
    ``eventTime``), ``event_type`` and ``player_id`` (canonical lower-case id). Messages with a
    null player id or an unmapped record name yield nothing; malformed ones are rejects, which
    fail the job when ``strict`` is set.
    """
    if strict:
        decoded = decode_messages(messages, schema_catalog(schemas), topic)
        return events_of(fail_on_rejects(decoded))
    return events_of(decode_messages(messages, schema_catalog(schemas), topic, events_only=True))


def decode_rejects(messages: DataFrame, schemas: DataFrame, topic: str = PLAYER_TOPIC) -> DataFrame:
    """The quarantine: messages of ``topic`` that cannot become events, with the first reason."""
    return rejects_of(decode_messages(messages, schema_catalog(schemas), topic))


def decode_summary(messages: DataFrame, schemas: DataFrame, topic: str = PLAYER_TOPIC) -> DataFrame:
    """Data-quality report: messages per (schema id, outcome).

    The outcome is the event type of a yielded event, else the reject reason, else
    ``null_player_id`` or ``unmapped_name``. Counts sum to the number of messages of the topic.
    """
    decoded = decode_messages(messages, schema_catalog(schemas), topic)
    return decoded.groupBy("schema_id", "outcome").agg(F.count(F.lit(1)).alias("n"))


def player_id_normalization(
    messages: DataFrame, schemas: DataFrame, topic: str = PLAYER_TOPIC
) -> DataFrame:
    """Every raw ``playerId`` text seen on the topic, whether it is valid and its canonical form.

    Covers messages that decode and carry an ``eventTime``, whatever their record name, with a
    non-null ``playerId``. One row per distinct raw text (compared exactly) with the number of
    messages carrying it.
    """
    decoded = decode_messages(messages, schema_catalog(schemas), topic)
    passed_checks = F.col("reason").isNull() | (F.col("reason") == "bad_player_id")
    seen = decoded.where(passed_checks & F.col("raw_player_id").isNotNull())
    counted = seen.groupBy(F.col("raw_player_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    valid = F.coalesce(is_valid_player_id(F.col("raw_id")), F.lit(False))
    return counted.select(
        "raw_id",
        valid.alias("valid"),
        normalize_player_id(F.col("raw_id")).alias("player_id"),
        "n_messages",
    )
