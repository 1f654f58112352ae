"""Exact search for the vectors with the highest inner product, pruned by segment statistics.

A vector is cut into segments, and each keeps its mean and deviation. They bound the distance of two
vectors from below, and so their inner product from above. Bounds over few segments sort out most
candidates, bounds over more segments most of the rest, and only the survivors are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = (2, 8)
#: Queries that are sent to all tasks at once; more are searched in turns.
QUERIES = 20_000
#: Pairs whose coarse bounds, and whose components, are in memory at once.
PAIRS = 2_000_000
GATHERED = 50_000
RESULT = "query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame) -> DataFrame:
    """vec_id and the vector floor(256 * x), without vectors that are null or hold a null or non-finite x."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    return table.where(F.col("vec_id").isNotNull() & finite).select("vec_id", whole.alias("vector"))


class Segments:
    """Mean and deviation of vectors' segments, scaled so that a product of two vectors' is the bound."""

    def __init__(self, vectors: np.ndarray, count: int):
        means, deviations = [], []
        for part in np.array_split(vectors.astype(float), min(count, vectors.shape[1]), axis=1):
            means.append(part.mean(1) * np.sqrt(part.shape[1]))
            deviations.append(np.sqrt(np.square(part - part.mean(1, keepdims=True)).sum(1)))
        self.values = np.array(means + deviations).T


class Search:
    """The best candidates so far for queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.levels = [Segments(vectors, n).values for n in LEVELS]
        self.least = np.full(len(ids), -np.inf)
        self.found = [np.zeros(0, np.int64)] * 3

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        size = max(1, PAIRS // max(1, len(self.ids)))
        for start in range(0, len(ids), size):
            self._offer(ids[start : start + size], vectors[start : start + size])

    def _offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        coarse, fine = (Segments(vectors, n).values for n in LEVELS)
        # Bounds are rounded, scores are whole numbers.
        slack = 0.5 + 1e-9 * np.abs(coarse).max() * np.abs(self.levels[0]).max() * len(coarse[0])
        query, row = np.nonzero(self.levels[0] @ coarse.T + slack >= self.least[:, None])
        better = [self.found]
        for start in range(0, len(query), GATHERED):
            q, r = query[start : start + GATHERED], row[start : start + GATHERED]
            likely = np.einsum("ij,ij->i", self.levels[1][q], fine[r]) + slack >= self.least[q]
            q, r = q[likely], r[likely]
            score = np.einsum("ij,ij->i", self.vectors[q], vectors[r])
            good = (score >= self.least[q]) & (ids[r] != self.ids[q])
            better.append([q[good], score[good], ids[r[good]]])
        query, score, other = (np.concatenate(x) for x in zip(*better))
        order = np.lexsort((other, -score, query))
        query, score, other = query[order], score[order], other[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.found = [x[rank < self.k] for x in (query, score, other)]
        last = rank == self.k - 1
        self.least[query[last]] = score[last]

    def results(self) -> pa.RecordBatch:
        query, score, other = self.found
        return pa.RecordBatch.from_arrays([pa.array(self.ids[query]), pa.array(other), pa.array(score)], ["query_id", "vec_id", "score"])


def _by_length(ids: list[int], vectors: list[list[int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.array([len(v) for v in vectors])
    for length in np.unique(lengths[lengths > 0]):
        here = np.flatnonzero(lengths == length)
        yield np.array([ids[i] for i in here], np.int64), np.array([vectors[i] for i in here], np.int64)


def highest_products(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row, the `k` other rows with the highest inner product: query_id, rank, vec_id, score.

    `table` has vec_id and embedding; components count as floor(256 * x). Ties go to the smaller vec_id.
    Rows with a query's id count as the query itself, and only vectors of equal length are compared.
    Queries are sent to the tasks in bounded parts, each of which is searched against all rows.
    """
    vectors = whole_vectors(table)
    queries = whole_vectors(table.where(is_query))
    turns = -(-queries.count() // (QUERIES // 2)) or 1
    found = None
    for turn in range(turns):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(turns)) == turn).dropDuplicates(["vec_id"]).collect()
        searches = {}
        for ids, values in _by_length([r["vec_id"] for r in rows], [r["vector"] for r in rows]):
            search = searches[values.shape[1]] = Search(ids, values, k)
            # Queries are rows too: the best among them say from which score on others matter.
            search.offer(ids, values)
            search.found = [x[:0] for x in search.found]

        def scan(batches: Iterator[pa.RecordBatch], searches: dict[int, Search] = searches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, values in _by_length(batch.column("vec_id").to_pylist(), batch.column("vector").to_pylist()):
                    if values.shape[1] in searches:
                        searches[values.shape[1]].offer(ids, values)
            for search in searches.values():
                yield search.results()

        part = vectors.mapInArrow(scan, RESULT)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
