"""Stored tables: results follow their input, and nothing is left behind."""

import os

import pyarrow.parquet as pq
import pytest

from rillet import jobs
from rillet.storage import shared_folder, stored_tables


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize(
    "job, table",
    [(jobs.pairwise_average_job, "keyed_values"), (jobs.engagement_rate_job, "player_messages"), (jobs.player_sessions, "player_messages")],
)
def test_result_follows_a_table_changed_outside_spark(spark, sf0001, tmp_path, job, table):
    for name in (table, "avro_schemas"):
        pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    before = _rows(job(spark, str(tmp_path)))
    rows = pq.read_table(f"{sf0001}/{table}.parquet")
    pq.write_table(rows.slice(0, len(rows) // 4), tmp_path / f"{table}.parquet")
    (tmp_path / "fresh").mkdir()
    for name in (table, "avro_schemas"):
        pq.write_table(pq.read_table(tmp_path / f"{name}.parquet"), tmp_path / "fresh" / f"{name}.parquet")
    after = _rows(job(spark, str(tmp_path)))
    assert 0 < len(after) < len(before)
    assert after == _rows(job(spark, str(tmp_path / "fresh")))


def test_nothing_stays_cached_or_stored(spark, sf0001):
    spark.catalog.clearCache()
    folder = shared_folder(spark).removeprefix("file:")
    found = set(os.listdir(folder))
    with stored_tables():
        assert jobs.engagement_by_players(spark, sf0001).count() > 0
        assert set(os.listdir(folder)) > found
    assert set(os.listdir(folder)) == found
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert spark._jsc.getPersistentRDDs().isEmpty()
