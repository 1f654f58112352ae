from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rillet.llm import near_duplicates
from rillet.llm.components import connected_components
from tests.llm.documents import table, texts


def roots(links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {x: find(x) for x in list(parent)}


def test_components_of_chains_stars_and_random_links(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(50, x) for x in range(60, 90)]
    links += [(pick.randrange(100, 200), pick.randrange(100, 200)) for _ in range(60)]
    found = connected_components(spark.createDataFrame([*links, (7, 7), (None, 5)], "a long, b long")).collect()
    expected = roots([link for link in links if link[0] != link[1]])
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_brute_force(spark):
    rows = texts(60)
    rows += [f"{rows[0]} {i}" for i in range(40)]
    docs = table(spark, rows)
    expected = {r["doc_id"]: simhash(r["text"]) for r in docs.collect()}
    links = [(a, b) for a in expected for b in expected if a <= b and (expected[a] ^ expected[b]).bit_count() <= 4]
    groups = roots(links)
    for row in near_duplicates.near_duplicate_groups(docs).collect():
        assert row["fingerprint"] == f"{expected[row['doc_id']]:016x}"
        assert row["component_id"] == groups[row["doc_id"]]


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_large_groups_are_linked_in_shares(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(near_duplicates, "GROUP", 8)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", broadcast_rows)
    pick = random.Random(4)
    near = [sum(1 << b for b in pick.sample(range(64), 2)) for _ in range(60)]
    values = sorted({*near, *(pick.getrandbits(64) for _ in range(60))})
    signed = [int(np.array(v, np.uint64).view(np.int64)) for v in values]
    links = near_duplicates.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 4).collect()
    expected = roots([(a, b) for a, x in zip(signed, values) for b, y in zip(signed, values) if a < b and (x ^ y).bit_count() <= 4])
    assert roots([(r["a"], r["b"]) for r in links]) == expected


def test_parts_cover_the_distance_at_every_size():
    for total in (10, 10**5, 10**9):
        together = np.full((64, 64), total / 4) + np.eye(64) * total / 4
        parts = near_duplicates.choose_parts(together, total, 4)
        assert sum(1 + 2 * flips for _, flips in parts) >= 5
        bits = [b for part, _ in parts for b in part]
        assert len(bits) == len(set(bits))


def test_no_documents(spark):
    assert near_duplicates.near_duplicate_groups(table(spark, texts(0)).limit(0)).count() == 0
