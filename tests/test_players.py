"""Player states, sessions, group starts and words of large files, against plain loops."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rillet import jobs
from rillet.plans import decode, players, words
from rillet.sources.tables import read_table
from rillet.streaming.players import read_player_status, start_player_status
from tests import bruteforce as bf


@pytest.mark.parametrize("hot_rows", [10**9, 200])
def test_players_registered_and_online_match_a_loop(spark, sf0001, hot_rows):
    events = jobs.player_events(spark, sf0001)
    registered, online, want = set(), set(), {}
    for r in sorted(events.collect(), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        if r["event_type"] == "REGISTERED":
            registered.add(r["player_id"])
        elif r["event_type"] == "ONLINE":
            online.add(r["player_id"])
        else:
            online.discard(r["player_id"])
        want[r["partition"], r["offset"]] = (len(registered), len(online))
    rows = players.engagement_by_players(events, hot_rows).collect()
    assert {(r["partition"], r["offset"]): (r["registered_players"], r["online_players"]) for r in rows} == want


@pytest.mark.parametrize("hot_rows", [10**9, 200])
def test_sessions_match_a_loop(spark, sf0001, hot_rows):
    events = jobs.player_events(spark, sf0001)
    sessions = {}
    for r in sorted(events.collect(), key=lambda r: (r["event_time"], r["timestamp"], r["partition"], r["offset"])):
        own = sessions.setdefault(r["player_id"], [])
        is_open = bool(own) and own[-1][1] is None
        if r["event_type"] == "ONLINE" and not is_open:
            own.append([r["event_time"], None])
        elif r["event_type"] == "OFFLINE" and is_open:
            own[-1][1] = r["event_time"]
    want = sorted((p, i + 1, a) for p, own in sessions.items() for i, (a, _) in enumerate(own))
    rows = players.player_sessions(events, hot_rows).collect()
    assert sorted((r["player_id"], r["session_no"], r["started_at"]) for r in rows) == want
    assert all(r["ended_at"] == sessions[r["player_id"]][r["session_no"] - 1][1] for r in rows)


def test_group_starts_lead_to_the_unread_records(spark, sf0001):
    starts = jobs.live_start_offsets(spark, sf0001).where("group_id = 'engagement-rate-job'")
    assert starts.agg({"messages": "sum"}).first()[0] == jobs.committed_offset_start(spark, sf0001).count()


def test_words_of_files_read_in_many_parts(spark, scratch):
    """Byte-order marks, carriage returns and missing last line ends, in files cut every 64 bytes."""
    texts = ["\ufeffone two\r\n" + "a b  é\n" * 50, "\ufeffone", "one\ufeff two\n\n", "", "\ufeff\nx"]
    for i, text in enumerate(texts):
        with open(os.path.join(scratch, f"{i}.txt"), "wb") as file:
            file.write(text.encode())
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "path string, content string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        got = {r["word"]: r["n"] for r in words.word_count_folder(spark, scratch).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == {r["word"]: r["n"] for r in words.word_count_job(table).collect()}


HOUR = dt.timedelta(hours=1)


def test_peaks_match_a_count_at_every_instant(spark, sf0001):
    events = jobs.player_events(spark, sf0001).cache()
    last = events.agg({"event_time": "max"}).first()[0].replace(minute=0, second=0, microsecond=0) + HOUR
    spans = [(r["started_at"], r["ended_at"] or last) for r in players.player_sessions(events).collect()]
    spans = [(a, b) for a, b in spans if a < b]
    rows = sorted(players.peak_players_online(events, hot_rows=200).collect())
    assert rows[0]["hour_start"] == min(a for a, _ in spans).replace(minute=0, second=0, microsecond=0)
    assert [r["hour_start"] for r in rows] == [rows[0]["hour_start"] + i * HOUR for i in range(len(rows))]
    assert rows[-1]["hour_start"] + HOUR == last
    for row in [*rows[:20], *rows[-5:]]:
        start, end = row["hour_start"], row["hour_start"] + HOUR
        near = [(max(a, start), min(b, end)) for a, b in spans if a < end and b > start]
        counts = {t: sum(a <= t < b for a, b in near) for t in {start, *(a for a, _ in near)}}
        assert (row["peak_players"], row["peak_at"]) == (max(counts.values()), min(t for t, n in counts.items() if n == max(counts.values())))
        assert row["average_players"] == pytest.approx(sum((b - a) / HOUR for a, b in near))


def test_retention_matches_a_loop(spark, sf0001):
    events = jobs.player_events(spark, sf0001).collect()
    joined, active = {}, defaultdict(set)
    for r in events:
        day = r["event_time"].date()
        if r["event_type"] == "REGISTERED":
            joined[r["player_id"]] = min(day, joined.get(r["player_id"], day))
        elif r["event_type"] == "ONLINE":
            active[day].add(r["player_id"])
    last, want = max(r["event_time"].date() for r in events), {}
    for first in set(joined.values()):
        cohort = {p for p, day in joined.items() if day == first}
        for i in range((last - first).days + 1):
            n = len(cohort & active[first + dt.timedelta(days=i)])
            want[first, i] = (len(cohort), n, n / len(cohort) * 100.0)
    assert {tuple(r[:2]): tuple(r[2:]) for r in jobs.registration_retention(spark, sf0001).collect()} == want


def test_reports_without_events_are_empty(spark, sf0001):
    none = jobs.player_events(spark, sf0001).limit(0)
    assert players.peak_players_online(none).count() == players.registration_retention(none).count() == 0


def test_chat_words_match_a_count_of_the_texts(spark, sf0001):
    schemas = bf.parse_schemas(read_table(spark, sf0001, "avro_schemas").collect())
    chats = {sid for sid, schema in schemas.items() if schema["name"].split(".")[-1] == "PlayerChatted"}
    counts = defaultdict(Counter)
    for r in read_table(spark, sf0001, "player_messages").where(F.col("topic") == decode.PLAYER_TOPIC).collect():
        _, reason, sid, ms, _ = bf.classify(r["value"], schemas)
        if reason is None and sid in chats:
            text = bf.decode_record(bytes(r["value"]), schemas[sid])["text"][1]
            counts[ms // 3_600_000].update([] if text is None else bf.split_tokens(text))
    want = {(h * 3600, i + 1, w, n) for h, c in counts.items() for i, (w, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:10])}
    rows = jobs.chat_top_words(spark, sf0001).withColumn("hour_start", F.unix_seconds("hour_start")).collect()
    assert want and {tuple(r) for r in rows} == want


def test_player_states_of_a_stopped_stream_match_a_loop(spark, sf0001, scratch):
    """Messages come in mixed order and in three runs, so many events arrive after newer ones."""
    messages, schemas = read_table(spark, sf0001, "player_messages"), read_table(spark, sf0001, "avro_schemas")
    for i in range(3):
        messages.where(f"pmod(xxhash64(offset), 3) = {i}").write.parquet(f"{scratch}/in/{i}")
        rows = spark.readStream.schema(messages.schema).parquet(f"{scratch}/in/*")
        start_player_status(rows, schemas, f"{scratch}/out", f"{scratch}/ckpt", available_now=True).awaitTermination()
    want = {}
    for r in sorted(jobs.player_events(spark, sf0001).collect(), key=lambda r: (r["event_time"], r["timestamp"], r["partition"], r["offset"])):
        registered, online, since, _, n = want.get(r["player_id"], (None, False, None, None, 0))
        if r["event_type"] == "REGISTERED":
            registered = registered or r["event_time"]
        else:
            online, since = r["event_type"] == "ONLINE", r["event_time"]
        want[r["player_id"]] = (registered, online, since, r["event_time"], n + 1)
    rows = read_player_status(spark, f"{scratch}/out").collect()
    assert len(rows) == len(want) and {r[0]: tuple(r[1:]) for r in rows} == want
