"""Score documents by an n-gram language model with stupid backoff, counted over the same documents.

Each Arrow slice of documents becomes a block of word numbers. The distinct n-grams of every block go to
count tables that are partitioned by the n-grams' hash; the totals come back to the block, where they are
joined to its n-grams and summed up per document. What a document says itself doesn't count for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.shared import pack_numbers, slices, unpack_numbers, write_once

#: Bytes of text whose n-grams are counted in one task, on average.
TEXT_IN_TASK = 12_000_000
BACKOFF = 0.4


def blocks(docs: DataFrame) -> DataFrame:
    """Documents as blocks: ids, numbers of words, distinct words' hashes, and each word's place in these."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for part in slices(batches):
            words = [(t or "").encode().split() for t in part.column("text").to_pylist()]
            counts = np.array([len(w) for w in words], np.int32)
            hashes = np.fromiter((xxh3_64_intdigest(w) for doc in words for w in doc), np.uint64, counts.sum())
            # Frequent words get small numbers, which compress better.
            vocabulary, word, times = np.unique(hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-times, kind="stable")
            vocabulary, word = vocabulary[order], np.argsort(order)[word]
            columns = [[uuid.uuid4().int >> 65], [len(word)], [part.column("doc_id").to_pylist()], [pack_numbers(counts)], [pack_numbers(vocabulary)], [pack_numbers(word.astype(np.int32))]]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "n_words", "doc_ids", "counts", "vocabulary", "words"])

    schema = "block long, n_words long, doc_ids array<long>, counts binary, vocabulary binary, words binary"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def block_grams(vocabulary: bytes, words: bytes, counts: bytes, order: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Each word's document, and for n from 1 on the hash of the n-gram that ends with it and whether
    all of that lies in the document."""
    hashes, sizes = unpack_numbers(vocabulary, "<u8")[unpack_numbers(words, "<i4")], unpack_numbers(counts, "<i4")
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams, whole = [hashes], [np.ones(len(doc), bool)]
    for n in range(1, order):
        mixed = (np.r_[np.zeros(1, np.uint64), grams[-1][:-1]] ^ np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = ((mixed ^ mixed >> np.uint64(32)) + hashes) * np.uint64(0xD6E8FEB86659FD93)
        grams.append(mixed ^ mixed >> np.uint64(32))
        whole.append(at >= n)
    return doc, [g[: len(doc)] for g in grams], whole


def score_documents(docs: DataFrame, order: int = 2) -> DataFrame:
    """Mean natural logarithm of the words' scores: doc_id, n_words, mean_log_score.

    A word scores the share of its context's occurrences in other documents that it follows; if it never
    does, `BACKOFF` times its score with a context shorter by a word. A word that no other document has
    counts as if it occurred there once in all. Without words the mean is null. Counts are 64-bit hashes'.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // TEXT_IN_TASK)
    stored = write_once(blocks(docs), "blocks")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, grams, whole = block_grams(row["vocabulary"], row["words"], row["counts"], order)
                rows = []
                for n in range(order):
                    distinct, times = np.unique(grams[n][whole[n]], return_counts=True)
                    bounds = np.searchsorted((distinct >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1))
                    for b in np.flatnonzero(np.diff(bounds)).tolist():
                        some = slice(bounds[b], bounds[b + 1])
                        rows.append((b, n, row["block"], pack_numbers(distinct[some]), pack_numbers(times[some].astype(np.int32))))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["bucket", "n", "block", "grams", "times"])

    def total(table: pa.Table) -> pa.Table:
        grams = [unpack_numbers(g, "<u8") for g in table["grams"].to_pylist()]
        times = np.concatenate([unpack_numbers(t, "<i4") for t in table["times"].to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        totals = np.bincount(which, times).astype(np.int64)[which]
        ends = np.cumsum([len(g) for g in grams])
        back = [pack_numbers(totals[e - len(g) : e]) for g, e in zip(grams, ends)]
        return pa.table({"block": table["block"], "n": table["n"], "bucket": table["bucket"], "totals": pa.array(back, pa.binary())})

    exploded = stored.mapInArrow(explode, "bucket long, n int, block long, grams binary, times binary")
    totals = exploded.groupBy("n", "bucket").applyInArrow(total, "block long, n int, bucket long, totals binary")
    n_words = stored.agg(F.sum("n_words")).first()[0] or 0

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        doc, grams, whole = block_grams(row["vocabulary"], row["words"], row["counts"], order)
        sizes = unpack_numbers(row["counts"], "<i4")
        parts = sorted(found.to_pylist(), key=lambda r: (r["n"], r["bucket"]))
        # others[n]: how often the n-gram that ends with a word occurs in other documents
        others = [np.maximum(n_words - sizes[doc], 1)]
        for n in range(order):
            own = np.flatnonzero(whole[n])
            distinct, which = np.unique(grams[n][own], return_inverse=True)
            known = np.concatenate([unpack_numbers(r["totals"], "<i8") for r in parts if r["n"] == n] or [np.zeros(0, np.int64)])
            _, same, times = np.unique(doc[own] * np.int64(len(distinct) + 1) + which, return_inverse=True, return_counts=True)
            count = np.zeros(len(doc))
            count[own] = known[which] - times[same]
            others.append(count)
        result, open_, factor = np.zeros(len(doc)), np.ones(len(doc), bool), np.ones(len(doc))
        for n in range(order, 0, -1):
            context = others[0] if n == 1 else np.r_[0, others[n - 1][:-1]][: len(doc)]
            hit = open_ & whole[n - 1] & (others[n] > 0)
            result[hit] = np.log(factor[hit] * others[n][hit] / context[hit])
            open_ &= ~hit
            factor[open_ & whole[n - 1]] *= BACKOFF if n > 1 else 1
        result[open_] = np.log(factor[open_] / others[0][open_])
        sums = np.bincount(doc, result, minlength=len(sizes))
        means = [s / n if n else None for s, n in zip(sums.tolist(), sizes.tolist())]
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": pa.array(sizes.astype(np.int64)), "mean_log_score": pa.array(means, pa.float64())})

    schema = "doc_id long, n_words long, mean_log_score double"
    return stored.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(score, schema)
