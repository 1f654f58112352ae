from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rillet.llm import nearest


def test_best_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES", 20)
    pick = random.Random(1)
    rows = [(i, [pick.gauss(0, 1) for _ in range(12)], 0) for i in range(400)]
    rows += [(400 + i, rows[0][1], 0) for i in range(60)]
    rows += [(500, None, 0), (501, [1.0, None] * 6, 0), (550, [math.nan] * 12, 0), (600, [math.inf] * 12, 0), (650, [1.0, 2.0], 0), (651, [3.0, 1.0], 0), (700, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(3)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    found = nearest.highest_products(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest.highest_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
