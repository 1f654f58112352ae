"""Remove passages that repeat, word for word, what a document with a smaller id says.

Runs of `k` words are the edges of a de Bruijn graph. Edges that occur in several documents point to
their first document; edges that follow each other in both documents are a path without branches and
are compacted into one span with its source. Edges are sent to a shuffle only for the first document of
each Arrow slice that has them, so that a passage in very many documents stays cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.shared import pack_numbers, slices, unpack_numbers, write_once

#: Bytes of text whose edges meet in one task, on average.
TEXT_IN_TASK = 12_000_000
SPAN = "doc_id long, at int, edges int, source long, source_at int"


def edge_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every `k` consecutive word hashes. Each place mixes in its own way, so that hashes of
    overlapping runs are independent."""
    total = np.zeros(max(len(words) - k + 1, 0), np.uint64)
    for place in range(k):
        mixed = (words[place : place + len(total)] ^ np.uint64(0x9E3779B97F4A7C15 * (2 * place + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
        total += (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return total ^ total >> np.uint64(31)


def _values(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    parts = [unpack_numbers(packed, kind) for packed in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _runs(doc: np.ndarray, at: np.ndarray, source: np.ndarray, source_at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compact edges, in order of document and place, that follow each other in the source too."""
    if not len(doc):
        return doc, at, at, source, source_at
    goes_on = (doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + 1) & (source[1:] == source[:-1]) & (source_at[1:] == source_at[:-1] + 1)
    starts = np.flatnonzero(np.r_[True, ~goes_on])
    return doc[starts], at[starts], np.diff(np.r_[starts, len(doc)]).astype(np.int32), source[starts], source_at[starts]


def repeated_spans(docs: DataFrame, k: int = 13) -> DataFrame:
    """Runs of edges whose words also start in a document with a smaller id.

    Returns doc_id, at (word where the run starts), edges (their number; the run covers edges + k - 1
    words), source and source_at (the same words there). Rows without an id or text have no edges.
    """
    texts = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // TEXT_IN_TASK)

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for part in slices(batches):
            ids = part.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            # One document's words at a time: as objects they take some ten times their text.
            texts_in_order = (part.column("text")[i].as_py().encode().split() for i in order.tolist())
            hashes = [np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)) for words in texts_in_order]
            counts = np.array([len(h) for h in hashes])
            hashes = np.concatenate(hashes)
            doc, at = np.repeat(ids[order], counts), (np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.int32)
            edge = edge_hashes(hashes, k)
            whole = at[k - 1 :] >= k - 1
            edge, doc, at = edge[whole], doc[: len(edge)][whole], at[: len(edge)][whole]
            order = np.argsort(edge, kind="stable")
            first = np.r_[True, edge[order][1:] != edge[order][:-1]] if len(edge) else np.zeros(0, bool)
            first = order[np.flatnonzero(first)][np.cumsum(first) - 1]
            later = doc[order] > doc[first]
            # Known to repeat an earlier document of this slice: compacted here.
            known = np.full(len(edge), -1)
            known[order[later]] = first[later]
            here = np.flatnonzero(known >= 0)
            spans = _runs(doc[here], at[here], doc[known[here]], at[known[here]])
            rows = [(int(ids[0]) % buckets, None, *map(pack_numbers, spans))]
            order = order[~later]
            bucket = (edge[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            bounds = np.searchsorted(bucket, np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(bounds)).tolist():
                some = order[bounds[b] : bounds[b + 1]]
                rows.append((b, pack_numbers(edge[some]), pack_numbers(doc[some]), pack_numbers(at[some]), None, None, None))
            names = ["bucket", "edge", "doc_id", "at", "edges", "source", "source_at"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if n == "bucket" else pa.binary()) for n, c in zip(names, zip(*rows))], names)

    def meet(table: pa.Table) -> pa.Table:
        local = table.filter(pc.is_null(table["edge"]))
        table = table.filter(pc.is_valid(table["edge"]))
        edge, doc, at = _values(table["edge"], "<u8"), _values(table["doc_id"], "<i8"), _values(table["at"], "<i4")
        order = np.argsort(edge, kind="stable")
        same = edge[order][1:] == edge[order][:-1]
        order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
        order = order[np.lexsort((at[order], doc[order], edge[order]))]
        first = np.r_[True, edge[order][1:] != edge[order][:-1]] if len(order) else np.zeros(0, bool)
        first = order[np.flatnonzero(first)][np.cumsum(first) - 1]
        later = doc[order] > doc[first]
        one = np.ones(later.sum(), np.int32)
        found = (doc[order[later]], at[order[later]], one, doc[first[later]], at[first[later]])
        kinds = ("<i8", "<i4", "<i4", "<i8", "<i4")
        names = ("doc_id", "at", "edges", "source", "source_at")
        return pa.table({n: np.concatenate([_values(local[n], t), f]) for n, t, f in zip(names, kinds, found)})

    schema = "bucket long, edge binary, doc_id binary, at binary, edges binary, source binary, source_at binary"
    return compact(texts.mapInArrow(edges, schema).groupBy("bucket").applyInArrow(meet, SPAN))


def compact(spans: DataFrame) -> DataFrame:
    """Join spans that follow each other in a document and in its source."""
    spans = spans.withColumn("shift", F.col("source_at") - F.col("at"))
    path = Window.partitionBy("doc_id", "source", "shift").orderBy("at")
    starts = F.coalesce(F.lag(F.col("at") + F.col("edges")).over(path) != F.col("at"), F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("path", F.sum("starts").over(path))
    joined = numbered.groupBy("doc_id", "source", "shift", "path").agg(F.min("at").alias("at"), F.sum("edges").cast("int").alias("edges"))
    return joined.select("doc_id", "at", "edges", "source", (F.col("at") + F.col("shift")).alias("source_at"))


def verify(spans: DataFrame, docs: DataFrame, k: int = 13) -> DataFrame:
    """Leave out spans whose words differ from their source's.

    Two edges in a row have two independent 64-bit hashes in common with the source. A single edge could
    be a chance hit in a very large corpus, so its words are looked up and compared. A small file can hold
    millions of them, as a passage in very many documents has one source, so the joins never broadcast.
    """
    single = spans.where("edges = 1")
    places = single.select("doc_id", "at").union(single.select("source", "source_at"))
    places = places.groupBy("doc_id").agg(F.collect_set("at").alias("places"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = []
            for doc_id, text, starts in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "places"))):
                words = text.encode().split()
                found += [(doc_id, at, sha256(b" ".join(words[at : at + k])).digest()) for at in starts]
            columns = list(zip(*found)) or [()] * 3
            kinds = (pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "at", "words"])

    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(places.hint("merge"), "doc_id")
    said = write_once(texts.mapInArrow(look_up, "doc_id long, at int, words binary"), "edges").distinct()
    source = said.select(F.col("doc_id").alias("source"), F.col("at").alias("source_at"), "words")
    same = single.join(said.hint("merge"), ["doc_id", "at"]).join(source.hint("merge"), ["source", "source_at", "words"], "left_semi")
    return spans.where("edges > 1").unionByName(same.select(spans.columns))


def remove_repeats(docs: DataFrame, k: int = 13) -> DataFrame:
    """Add n_words, n_removed and kept_text (the words left, one space between them) to `docs`.

    Removed is every word in a run of `k` words that also starts in a document with a smaller doc_id;
    runs are judged on the input, not on what is left. A null text has no words. Rows that share an id
    count as copies of one document and keep what they share. Columns of the new names are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    spans = verify(write_once(repeated_spans(docs, k), "spans"), docs, k)
    by_doc = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("at", (F.col("at") + F.col("edges") + k - 1).alias("end"))).alias("_spans"))
    joined = docs.join(by_doc, docs["doc_id"] == by_doc["_id"], "left").select(*[docs[c] for c in docs.columns], "_spans")
    added = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            total, removed, kept = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist()):
                words, left, last = (text or "").encode().split(), [], 0
                for span in sorted(spans or [], key=lambda s: s["at"]):
                    left += words[last : max(last, span["at"])]
                    last = max(last, span["end"])
                left += words[last:]
                total.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            part = part.drop_columns(["_spans"])
            for name, values, kind in (("n_words", total, pa.int64()), ("n_removed", removed, pa.int64()), ("kept_text", kept, pa.string())):
                part = part.append_column(name, pa.array(values, kind))
            yield part

    return joined.mapInArrow(remove, T.StructType(docs.schema.fields + added.fields))


def removed_repeats(docs: DataFrame) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the text that is left."""
    left = remove_repeats(docs.select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
