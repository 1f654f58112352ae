"""Streaming jobs over small made-up inputs fed as several micro-batches of files."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import subprocess
import sys

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rillet.sinks.text import read_batches
from rillet.sources.kafka import MESSAGE_SCHEMA, latest_commits
from rillet.streaming import engagement as s_eng
from rillet.streaming import offline as s_off
from rillet.streaming import pairs as s_pairs
from rillet.streaming.decode import start_decode_stream
from tests import bruteforce as bf

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
MS0 = 1704067200000
RECORDS = {1: "PlayerRegistered", 2: "PlayerOnline", 3: "PlayerOffline"}
SCHEMA_OF = {"REGISTERED": 1, "ONLINE": 2, "OFFLINE": 3}
# Made-up player ids for the tests.
PLAYERS = {p: f"00000000-0000-0000-0000-00000000000{i}" for i, p in enumerate("abc", start=1)}


def _schemas(spark):
    rows = []
    for sid, name in RECORDS.items():
        schema = {
            "type": "record",
            "name": name,
            "fields": [
                {"name": "eventTime", "type": "long"},
                {"name": "playerId", "type": ["null", "string"]},
            ],
        }
        rows.append((sid, name, 1, json.dumps(schema)))
    return spark.createDataFrame(rows, "schema_id int, subject string, version int, schema_json string")


def _write_batches(spark, folder, batches, schema):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"chunk-{i:04d}"))


def _messages(events, start_offset=0):
    """events: (seconds, type, player) -> Kafka-shaped rows in that arrival order."""
    return [
        (
            PLAYERS[p].encode(),
            bf.frame(SCHEMA_OF[t], MS0 + int(sec * 1000), PLAYERS[p]),
            "game.server.events.v1",
            0,
            start_offset + i,
            BASE + dt.timedelta(seconds=start_offset + i + 1),
            0,
        )
        for i, (sec, t, p) in enumerate(events)
    ]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/chunk-*")


def test_engagement_stream_carries_totals_across_batches_and_restart(spark, scratch):
    seq = ["ONLINE", "OFFLINE", "OFFLINE", "REGISTERED", "ONLINE", "ONLINE", "ONLINE", "REGISTERED", "REGISTERED"]
    players = ["a", "a", "b", "a", "a", "a", "b", "a", "c"]
    rows = _messages([(i + 1, t, p) for i, (t, p) in enumerate(zip(seq, players))])
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    schemas = _schemas(spark)
    _write_batches(spark, inp, [rows[:2], rows[2:5]], MESSAGE_SCHEMA)
    q = s_eng.start_engagement_stream(_stream(spark, inp, MESSAGE_SCHEMA), schemas, out, ckpt, available_now=True)
    q.awaitTermination()
    # Stop, more input arrives, start again on the same checkpoint.
    spark.createDataFrame(rows[5:], MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inp, "chunk-0002"))
    q = s_eng.start_engagement_stream(_stream(spark, inp, MESSAGE_SCHEMA), schemas, out, ckpt, available_now=True)
    q.awaitTermination()
    got = [
        (r["registrations"], r["online"], r["line"].split(": ")[-1])
        for r in read_batches(spark, out).orderBy("offset").collect()
    ]
    assert got == [
        (0, 1, "Infinity"),
        (0, 0, "NaN"),
        (0, -1, "-Infinity"),
        (1, -1, "-100.00"),
        (1, 0, "0.00"),
        (1, 1, "100.00"),
        (1, 2, "200.00"),
        (2, 2, "100.00"),
        (3, 2, "66.67"),
    ]


def test_pending_value_survives_restart(spark, scratch):
    schema = "seq bigint, key bigint, value bigint"
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    _write_batches(spark, inp, [[(1, 1, 3), (2, 1, 5)], [(3, 1, 7)]], schema)
    q = s_pairs.start_pairwise_average(_stream(spark, inp, schema), out, ckpt, available_now=True)
    q.awaitTermination()
    first = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert first == [(1, 0, 4)]
    spark.createDataFrame([(4, 1, 4), (5, 1, 2), (6, 2, -3), (7, 2, -4)], schema).coalesce(1).write.parquet(
        os.path.join(inp, "chunk-0002")
    )
    q = s_pairs.start_pairwise_average(_stream(spark, inp, schema), out, ckpt, available_now=True)
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 0, 4), (1, 1, 5), (2, 0, -3)]


def _late_case(spark, scratch, seconds):
    events = [(s, "OFFLINE" if s == 1 else "ONLINE", "a" if s == 1 else "b") for s in seconds]
    rows = _messages(events)
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    _write_batches(spark, inp, [[r] for r in rows], MESSAGE_SCHEMA)
    events_stream = s_off.watermarked_events(_stream(spark, inp, MESSAGE_SCHEMA), _schemas(spark))
    result = s_off.players_with_and_without_offline_stream(events_stream)
    q = s_off.start_window_stream(result, out, ckpt, available_now=True)
    q.awaitTermination()
    dropped = sum(
        so.numRowsDroppedByWatermark for p in q.recentProgress for so in p.stateOperators
    )
    with_a = sorted(
        (r["window_start_ms"] - MS0) // 1000
        for r in read_batches(spark, out).where(F.col("players_with_offline") > 0).collect()
    )
    return with_a, dropped


def test_late_event_left_out_of_closed_windows(spark, scratch):
    with_a, dropped = _late_case(spark, scratch, [14, 14, 1, 500])
    assert with_a == [-5, 0]
    assert dropped == 2


def test_watermark_applies_one_batch_later(spark, scratch):
    with_a, dropped = _late_case(spark, scratch, [14, 1, 500])
    assert with_a == [-15, -10, -5, 0]
    assert dropped == 0


def test_line_stream_reads_arriving_files(spark, scratch):
    from rillet.streaming.words import read_line_stream

    inp = os.path.join(scratch, "in")
    os.makedirs(inp)
    with open(os.path.join(inp, "a.txt"), "wb") as f:
        f.write(b"sam said something\r\nsomething else happened\n")
    lines = read_line_stream(spark, inp)
    q = lines.writeStream.format("memory").queryName("arrived_lines_probe").start()
    q.processAllAvailable()
    q.stop()
    got = spark.sql("SELECT line, arrival_time FROM arrived_lines_probe").collect()
    assert sorted(r["line"] for r in got) == ["sam said something", "something else happened"]
    assert all(r["arrival_time"] is not None for r in got)


LINES = "arrival_time timestamp, line string"


def test_ingest_and_word_totals_resume_without_loss_or_double_counting(spark, scratch):
    from rillet.streaming.words import latest_totals, start_line_ingest, start_word_totals

    t = [BASE + dt.timedelta(seconds=s) for s in range(6)]
    first = [(t[0], "a b\r"), (t[1], "a b\r"), (t[2], " a")]
    second = [(t[3], "   "), (t[4], ""), (t[5], "b a")]
    inp = os.path.join(scratch, "in")
    landed, totals = os.path.join(scratch, "landed"), os.path.join(scratch, "totals")
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(os.path.join(inp, f"chunk-{i:04d}"))
        for start, out in ((start_line_ingest, landed), (start_word_totals, totals)):
            q = start(_stream(spark, inp, LINES), out, os.path.join(scratch, f"ckpt-{start.__name__}"), available_now=True)
            q.awaitTermination()
    got_lines = sorted((r["arrival_time"], r["line"]) for r in spark.read.parquet(landed).collect())
    want_lines = sorted(
        (a.replace(tzinfo=None), l[:-1] if l.endswith("\r") else l) for a, l in first + second
    )
    assert got_lines == want_lines
    got = {r["word"]: r["n"] for r in latest_totals(spark.read.parquet(totals)).collect()}
    assert got == {"a": 4, "b": 3, "": 2}


def test_stream_started_at_commits_counts_from_zero(spark, scratch):
    events = [(1, "REGISTERED", "a"), (2, "ONLINE", "a"), (3, "REGISTERED", "b"), (4, "ONLINE", "b"), (5, "OFFLINE", "a")]
    rows = _messages(events)
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    _write_batches(spark, inp, [rows[:3], rows[3:]], MESSAGE_SCHEMA)
    commits = spark.createDataFrame(
        [("engagement-rate-job", "game.server.events.v1", 0, 2, BASE)],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp",
    )
    q = s_eng.start_engagement_from_commits(
        _stream(spark, inp, MESSAGE_SCHEMA), _schemas(spark), commits, out, ckpt, available_now=True
    )
    q.awaitTermination()
    got = [(r["offset"], r["registrations"], r["online"]) for r in read_batches(spark, out).orderBy("offset").collect()]
    assert got == [(2, 1, 0), (3, 1, 1), (4, 1, 0)]


def test_runs_on_new_checkpoints_add_up_and_lost_totals_stop_the_report(spark, scratch):
    """Three runs over made-up messages, each started at the commits of those before it."""
    schemas, inp, out, commits = _schemas(spark), f"{scratch}/in", f"{scratch}/out", f"{scratch}/commits"

    def message(partition, offset):
        key, value, topic, _, _, timestamp, kind = _messages([(1, "ONLINE", "a")])[0]
        return key, value, topic, partition, offset, timestamp, kind

    known = spark.createDataFrame([], "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp")
    arriving = [[(0, 0), (1, 0), (2, 0)], [(1, 1)], [(0, 1), (2, 1)]]
    for run, places in enumerate(arriving):
        _write_batches(spark, f"{inp}/{run}", [[message(*place) for place in places]], MESSAGE_SCHEMA)
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{inp}/*/chunk-*")
        s_eng.start_engagement_from_commits(
            stream, schemas, known, out, f"{scratch}/ckpt{run}", offsets_path=commits, available_now=True
        ).awaitTermination()
        known = spark.createDataFrame(latest_commits(read_batches(spark, commits)).collect(), known.schema)
    found = [(r["partition"], r["offset"]) for r in read_batches(spark, out).collect()]
    assert sorted(found) == sorted(place for places in arriving for place in places)
    # The last run can't go on without the totals of its first batch.
    os.rename(f"{out}/_totals", f"{scratch}/moved")
    _write_batches(spark, f"{inp}/3", [[message(0, 2)]], MESSAGE_SCHEMA)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{inp}/*/chunk-*")
    with pytest.raises(StreamingQueryException, match="totals of the previous batch are missing"):
        s_eng.start_engagement_stream(stream, schemas, out, f"{scratch}/ckpt2", available_now=True).awaitTermination()


@pytest.mark.parametrize("job", ["events", "report"])
def test_schema_registered_between_batches_decodes_without_restart(spark, scratch, job):
    """Made-up messages, one a micro-batch; offline events get their schema after the first."""
    rows = _messages([(1, "ONLINE", "a"), (2, "OFFLINE", "a")])
    _write_batches(spark, f"{scratch}/in", [[r] for r in rows], MESSAGE_SCHEMA)
    messages, reads = _stream(spark, f"{scratch}/in", MESSAGE_SCHEMA), []

    def registry(session):
        reads.append(1)
        return _schemas(session).where(F.col("schema_id") <= 1 + len(reads))

    out, quarantine, ckpt = (f"{scratch}/{d}" for d in ("out", "quarantine", "ckpt"))
    if job == "events":
        query = start_decode_stream(messages, registry, out, quarantine, ckpt, available_now=True)
    else:
        query = s_eng.start_engagement_stream(messages, registry, out, ckpt, quarantine_path=quarantine, available_now=True)
    query.awaitTermination()
    assert len(reads) == 2
    assert sorted(r["offset"] for r in read_batches(spark, out).collect()) == [0, 1]


def test_readers_see_whole_batches_only(spark, scratch, monkeypatch):
    """A job that dies between two writes of a batch shows none of it; the resumed job completes it."""
    from rillet.sinks.text import read_hourly_text

    rows = _messages([(1, "REGISTERED", "a"), (2, "ONLINE", "a"), (3, "REGISTERED", "b"), (4, "ONLINE", "b")])
    # Made-up messages that are no frames, one for each batch.
    broken = [(b"k", b"\x01x", "game.server.events.v1", 0, 90 + i, BASE, 0) for i in range(2)]
    inp, out, ckpt, lines, bad = (os.path.join(scratch, d) for d in ("in", "out", "ckpt", "lines", "bad"))

    def run():
        q = s_eng.start_engagement_stream(
            _stream(spark, inp, MESSAGE_SCHEMA), _schemas(spark), out, ckpt, lines, bad, available_now=True
        )
        q.awaitTermination()

    def read():
        tables = read_batches(spark, out), read_hourly_text(spark, lines, out), read_batches(spark, bad, output=out)
        return [df.count() for df in tables]

    def stop(*_):
        raise OSError("stopped")

    _write_batches(spark, inp, [rows[:2] + broken[:1]], MESSAGE_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(s_eng, "write_batch_hourly_text", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert spark.read.parquet(out).count() == 2 and read_batches(spark, out).count() == 0
    run()
    assert read() == [2, 2, 1]
    spark.createDataFrame(rows[2:] + broken[1:], MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inp, "chunk-0001"))
    with monkeypatch.context() as patch:
        patch.setattr(s_eng, "write_batch", lambda df, path, n, real=s_eng.write_batch: stop() if path == bad else real(df, path, n))
        with pytest.raises(Exception, match="stopped"):
            run()
    assert read() == [2, 2, 1]
    run()
    assert read() == [4, 4, 2]


def test_word_totals_after_a_second_run_on_a_new_checkpoint(spark, scratch):
    from rillet.streaming.words import read_word_totals, start_word_totals

    inp, out = os.path.join(scratch, "in"), os.path.join(scratch, "totals")
    for i in range(3):
        spark.createDataFrame([(BASE, "a b"), (BASE, "a")], LINES).coalesce(1).write.parquet(os.path.join(inp, f"chunk-{i}"))
        # The first run takes two batches; the second starts again from all input.
        start_word_totals(_stream(spark, inp, LINES), out, os.path.join(scratch, f"ckpt-{i // 2}"), available_now=True).awaitTermination()
    assert {r["word"]: r["n"] for r in read_word_totals(spark, out).collect()} == {"a": 6, "b": 3}


def test_event_stream_has_schemas_registered_between_batches(spark, scratch):
    """A stream that reads the events table gets events of new schemas without a restart."""
    from rillet.streaming.decode import EVENT_SCHEMA, read_event_stream

    inp, events, bad, ckpt = (os.path.join(scratch, d) for d in ("in", "events", "bad", "ckpt"))
    known = [s["schema_id"] for s in _schemas(spark).collect() if "Offline" not in s["subject"]]
    registry = lambda session: _schemas(session).where(F.col("schema_id").isin(known))
    seen = []
    os.makedirs(events)
    query = read_event_stream(spark, events).writeStream.foreachBatch(lambda df, n: seen.extend(df.collect())).option("checkpointLocation", f"{ckpt}-read").start()
    try:
        for i, second in enumerate((1, 50)):
            rows = _messages([(second, "ONLINE", "a"), (second + 1, "OFFLINE", "a")], start_offset=2 * i)
            spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(inp, f"chunk-{i}"))
            start_decode_stream(_stream(spark, inp, MESSAGE_SCHEMA), registry, events, bad, ckpt, available_now=True).awaitTermination()
            query.processAllAvailable()
            known += [s["schema_id"] for s in _schemas(spark).collect()]
    finally:
        query.stop()
    assert sorted((r["offset"], r["event_type"]) for r in seen) == [(0, "ONLINE"), (2, "ONLINE"), (3, "OFFLINE")]
    assert spark.createDataFrame(seen, EVENT_SCHEMA).count() == read_batches(spark, events).count() == 3


@pytest.mark.parametrize("hot_rows", [10**7, 20])
def test_pairs_of_a_hot_key_in_many_tasks(spark, scratch, hot_rows):
    """Values of a key that is split, of rare keys and of none, in three batches and a restart."""
    schema = "seq bigint, key bigint, value bigint"
    rows = [(i, None if i % 50 == 7 else i % 9 if i % 3 else 100, None if i % 31 == 5 else i * i - 2000) for i in range(401)]
    inp, out, ckpt = (os.path.join(scratch, d) for d in ("in", "out", "ckpt"))
    for i, some in enumerate((rows[:133], rows[133:135], rows[135:])):
        spark.createDataFrame(some, schema).coalesce(1).write.parquet(os.path.join(inp, f"chunk-{i}"))
        if i:
            s_pairs.start_split_pairwise_average(
                _stream(spark, inp, schema), out, ckpt, available_now=True, hot_rows=hot_rows
            ).awaitTermination()
    values, expected = {}, []
    for _, key, value in rows:
        if key is not None and value is not None:
            values.setdefault(key, []).append(value)
    for key, own in values.items():
        expected += [(key, i // 2, int((own[i] + own[i + 1]) / 2)) for i in range(0, len(own) - 1, 2)]
    assert sorted(tuple(r) for r in read_batches(spark, out).collect()) == sorted(expected)


SORTS_OF_WINDOW_LINES = """
import sys
from pyspark.sql import SparkSession
from rillet.streaming.words import start_windowed_word_count

folder = sys.argv[1]
spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false").config("spark.eventLog.dir", folder + "/log")
    .getOrCreate()
)
lines = spark.range(100).selectExpr("timestamp_seconds(id) AS arrival_time", "'a b' AS line")
lines.write.parquet(folder + "/in")
arrived = spark.readStream.schema(lines.schema).parquet(folder + "/in")
start_windowed_word_count(arrived, folder + "/out", folder + "/ckpt", True, folder + "/lines").awaitTermination()
spark.stop()
"""


def test_window_lines_are_written_without_sorting_them(scratch):
    """In a session of its own, whose event log tells what the writes did."""
    os.mkdir(f"{scratch}/log")
    subprocess.run([sys.executable, "-c", SORTS_OF_WINDOW_LINES, scratch], check=True, cwd=os.path.dirname(os.path.dirname(__file__)), timeout=300)
    logs = [f for f in glob.glob(f"{scratch}/log/**/*", recursive=True) if os.path.isfile(f)]
    plans = [json.loads(line).get("physicalPlanDescription", "") for f in logs for line in open(f)]
    writes = [plan for plan in plans if f"{scratch}/lines" in plan]
    assert writes and not any("Sort" in plan for plan in writes)
