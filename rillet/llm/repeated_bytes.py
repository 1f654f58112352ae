"""Remove stretches of bytes that repeat, byte for byte, what a document with a smaller id says.

Two steps narrow the search, one decides. Of every `length` neighbouring bytes the group of 16 with the
smallest hash is an anchor, so equal stretches have equal anchors at equal places. Anchors that only one
document has are dropped. Around each other anchor all stretches that contain it are cut out as one
fragment, and fragments with the same anchor meet in one task.

There their suffixes are sorted column by column: each round puts one more byte in front of the suffix of
every fragment, reads the Burrows-Wheeler column (those bytes in the order of the suffixes), and from it
derives the next order and the lengths of common prefixes. As anchors align the fragments, equal stretches
always lie in the same column, so only the latest column needs to be kept. Suffixes that share `length`
bytes or more are the repeated stretches. The columns of a bucket lie in sequence in the shuffle's files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.shared import pack_numbers, shuffle_files_removed, slices, unpack_numbers, write_once

GRAM = 16
#: Bytes of text whose anchors meet in one task, on average.
TEXT_IN_TASK = 12_000_000
#: Longer texts are searched in pieces, and so many fragments are cut at a time.
PIECE = 4 << 20
FRAGMENTS = 1 << 17
#: Stands before the start and after the end of a text; no UTF-8 text has this byte.
OUTSIDE = 0xFF


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every place on."""
    if len(text) < GRAM:
        return np.zeros(0, np.uint64)
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    return _hash(words[:-8], words[8:])


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hashes of 16 bytes after 16 bytes in every row; the last ones are filled up with zeros."""
    rows = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, -rows.shape[1] % GRAM)))).view("<u8")
    return _hash(rows[:, ::2], rows[:, 1::2])


def _hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + (second ^ np.uint64(0x2545F4914F6CDD1D)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ mixed >> np.uint64(31)


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best of every `width` neighbours."""
    step = 1
    while 2 * step <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[: len(values) - width + step], values[width - step :]) if width > step else values


def anchors(hashes: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Places of grams whose hash is the smallest in a stretch of `length` bytes that starts at a `valid` place."""
    width = length - GRAM + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    short = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    least = np.where(valid[: len(short) - width + 1], _slide(short, width, np.minimum), np.uint32(0))
    edge = np.zeros(width - 1, np.uint32)
    return np.flatnonzero(_slide(np.concatenate([edge, least, edge]), width, np.maximum) == short)


def repeated_columns(columns: np.ndarray, doc: np.ndarray, length: int) -> np.ndarray:
    """Which stretches of fragments also lie in a fragment of a smaller document.

    `columns[c]` holds byte c of every fragment. Bit c of a result is set if the `length` bytes from column c
    on are equal to those of a fragment whose `doc` is smaller.
    """
    width, count = columns.shape
    found, order, common = np.zeros(count, np.uint64), np.arange(count), np.zeros(count, np.uint8)
    logs = np.frexp(np.arange(count + 1, dtype=np.float64))[1] - 1
    for column in range(width - 1, -1, -1):
        symbols = columns[column].take(order)
        step = np.argsort(symbols, kind="stable")
        symbols = symbols.take(step)
        same = np.flatnonzero(symbols[1:] == symbols[:-1])
        first, last = step.take(same) + 1, step.take(same + 1) + 1
        # Common prefixes of new neighbours: one byte more than the least between them, if that byte is equal.
        # Row k of the table has the least of 2^k old neighbours, and two such stretches cover what lies between.
        level = logs.take(last - first)
        least = np.zeros((level.max(initial=0) + 1, count), np.uint8)
        least[0] = common
        for k in range(1, len(least)):
            half = 1 << k - 1
            np.minimum(least[k - 1, :-half], least[k - 1, half:], out=least[k, :-half])
        table, row = least.ravel(), level * count
        common = np.zeros(count, np.uint8)
        common[same + 1] = np.minimum(table.take(row + first), table.take(row + last - (1 << level))) + 1
        order = order[step]
        if column <= width - length:
            starts = np.flatnonzero(common < length)
            if len(starts) < count:
                docs = doc[order]
                smallest = np.repeat(np.minimum.reduceat(docs, starts), np.diff(starts, append=count))
                found[order[docs > smallest]] |= np.uint64(1 << column)
    return found


def _packed(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    parts = [unpack_numbers(packed, kind) for packed in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    bucket = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(bounds)).tolist():
        yield b, order[bounds[b] : bounds[b + 1]]


def shared_anchors(texts: DataFrame, buckets: int, length: int) -> DataFrame:
    """Anchors that several documents have: `doc_id`, `version` and `at` (the byte where the anchor starts)."""
    kinds = {"bucket": pa.int64()} | {name: pa.binary() for name in ("hash", "doc_id", "version", "at")}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = []
            for text, doc_id, version in zip(*(part.column(c).to_pylist() for c in ("text", "doc_id", "version"))):
                for start in range(0, max(len(text) - length + 1, 0), PIECE):
                    found.append((doc_id, version, start, text[start : start + PIECE + length - 1]))
            if not found:
                continue
            sizes = np.array([len(f[3]) for f in found])
            ends = np.cumsum(sizes)
            hashes = gram_hashes(np.frombuffer(b"".join(f[3] for f in found), np.uint8))
            valid = np.ones(ends[-1], bool)
            for end in ends.tolist():
                valid[end - length + 1 : end] = False
            at = anchors(hashes, valid, length)
            piece = np.searchsorted(ends, at, "right")
            keys = [np.array([f[i] for f in found], kind)[piece] for i, kind in enumerate(("<i8", "<i4", "<i8"))]
            hashes, at = hashes[at], (at - (ends - sizes)[piece] + keys[2]).astype("<i4")
            short = (hashes >> np.uint64(32)).astype("<u4")
            yield _packed([(b, *(pack_numbers(v[some]) for v in (short, keys[0], keys[1], at))) for b, some in _by_bucket(hashes, buckets)], kinds)

    def meet(table: pa.Table) -> pa.Table:
        short, doc = _joined(table["hash"], "<u4"), _joined(table["doc_id"], "<i8")
        order = np.lexsort((doc, short))
        short, doc = short[order], doc[order]
        starts = np.flatnonzero(np.r_[True, short[1:] != short[:-1]]) if len(short) else np.zeros(0, int)
        counts = np.diff(starts, append=len(short))
        several = np.repeat(doc[starts] != doc[starts + counts - 1], counts)
        some = order[several]
        columns = {"doc_id": doc[several], "version": _joined(table["version"], "<i4")[some], "at": _joined(table["at"], "<i4")[some]}
        return pa.table(columns)

    schema = "bucket long, hash binary, doc_id binary, version binary, at binary"
    return texts.mapInArrow(find, schema).groupBy("bucket").applyInArrow(meet, "doc_id long, version int, at int")


def repeated_stretches(texts: DataFrame, buckets: int, length: int) -> DataFrame:
    """Stretches that also lie in a smaller document, around each anchor.

    Returns `doc_id`, `version`, `at` and `mask`: bit c stands for the stretch that starts `length - 16 - c`
    bytes before the anchor.
    """
    before, width = length - GRAM, 2 * length - GRAM
    everywhere = np.uint64((1 << before + 1) - 1)
    names = ("fragments", "doc_id", "version", "at", "mask")
    kinds = {"bucket": pa.int64()} | {name: pa.binary() for name in names}
    # Stored, so that the files of the anchors are gone before the texts are shuffled. Small files may hold many places: no broadcast.
    places = shared_anchors(texts, buckets, length).groupBy("doc_id", "version").agg(F.collect_list("at").alias("places"))
    places = write_once(places, "places").hint("merge")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            edge = bytes([OUTSIDE]) * length
            texts, places = part.column("text").to_pylist(), part.column("places")
            starts = np.cumsum([0] + [len(t) + 2 * length for t in texts])
            joined = np.frombuffer(b"".join(edge + t + edge for t in texts), np.uint8)
            row = np.repeat(np.arange(len(texts)), pc.list_value_length(places).to_numpy())
            at = places.flatten().to_numpy()
            doc, version = (part.column(c).to_numpy()[row] for c in ("doc_id", "version"))
            order = np.lexsort((at, doc))
            for some in (order[i : i + FRAGMENTS] for i in range(0, len(order), FRAGMENTS)):
                first = starts[row[some]] + length + at[some] - before
                fragments = joined[first[:, None] + np.arange(width)]
                hashes = row_hashes(fragments[:, before : before + GRAM])[:, 0]
                # Equal fragments of later documents repeat the first one as a whole; they need not meet others.
                total = np.zeros(len(some), np.uint64)
                for one in row_hashes(fragments).T:
                    total = (total ^ one) * np.uint64(0x9E3779B97F4A7C15) + (total >> np.uint64(29))
                _, leader, group = np.unique(total, return_index=True, return_inverse=True)
                later = doc[some] > doc[some][leader][group]
                rows = [(
                    int(some[0]) % buckets, None, pack_numbers(doc[some][later]), pack_numbers(version[some][later]),
                    pack_numbers(at[some][later]), pack_numbers(np.full(later.sum(), everywhere)),
                )]
                rest = np.flatnonzero(~later)
                for b, chosen in _by_bucket(hashes[rest], buckets):
                    own = some[rest[chosen]]
                    text = zstandard.compress(fragments[rest[chosen]].tobytes(), 1)
                    rows.append((b, text, pack_numbers(doc[own]), pack_numbers(version[own]), pack_numbers(at[own]), None))
                yield _packed(rows, kinds)

    def decide(table: pa.Table) -> pa.Table:
        known, open_ones = table.filter(pc.is_null(table["fragments"])), table.filter(pc.is_valid(table["fragments"]))
        text = b"".join(map(zstandard.decompress, open_ones["fragments"].to_pylist()))
        columns = np.ascontiguousarray(np.frombuffer(text, np.uint8).reshape(-1, width).T)
        doc = _joined(open_ones["doc_id"], "<i8")
        mask = repeated_columns(columns, doc, length)
        some = np.flatnonzero(mask)
        found = {"doc_id": doc, "version": _joined(open_ones["version"], "<i4"), "at": _joined(open_ones["at"], "<i4"), "mask": mask}
        types = {"doc_id": "<i8", "version": "<i4", "at": "<i4", "mask": "<u8"}
        return pa.table({n: np.concatenate([_joined(known[n], types[n]), v[some]]).astype(types[n].replace("u", "i")) for n, v in found.items()})

    schema = "bucket long, " + ", ".join(f"{name} binary" for name in names)
    fragments = texts.join(places, ["doc_id", "version"]).mapInArrow(cut, schema)
    return fragments.groupBy("bucket").applyInArrow(decide, "doc_id long, version int, at int, mask long")


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Add n_bytes, removed (start and length of every stretch taken out) and kept (the bytes left) to `docs`.

    Taken out is every byte of the text, as UTF-8, in `length` bytes that also start in a document with a
    smaller doc_id. Stretches may overlap, and are judged on the input, not on what is left. What is left may
    start or end within a character, so it is binary. A null text counts as empty; a row without doc_id is kept
    whole. Rows that share a doc_id do not repeat each other. Columns of the new names are replaced.
    """
    if not GRAM < length <= GRAM + 62:
        raise ValueError(f"length must be from {GRAM + 1} to {GRAM + 62}")
    docs = docs.drop("n_bytes", "removed", "kept")
    version = F.hash("text")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), version.alias("version"), F.col("text").cast("binary").alias("text")
    )
    with shuffle_files_removed(docs.sparkSession):
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        found = write_once(repeated_stretches(texts, max(64, size // TEXT_IN_TASK), length), "stretches")
    by_doc = found.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_of")).agg(F.collect_list(F.struct("at", "mask")).alias("_found"))
    joined = docs.join(by_doc, (docs["doc_id"] == by_doc["_id"]) & (F.hash(docs["text"]) == by_doc["_of"]), "left")
    joined = joined.select(*[docs[c] for c in docs.columns], by_doc["_found"].alias("_found"))
    added = T._parse_datatype_string("n_bytes bigint, removed array<struct<start: bigint, length: bigint>>, kept binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, found = part.column("text").cast(pa.binary()).fill_null(b""), part.column("_found").fill_null([])
            sizes = pc.binary_length(text).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            joined = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
            row = np.repeat(np.arange(len(text)), pc.list_value_length(found).to_numpy())
            at, mask = (found.flatten().field(name).to_numpy() for name in ("at", "mask"))
            some, column = np.nonzero(np.unpackbits(mask.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            start, row = at[some] + column - (length - GRAM), row[some]
            inside = (start >= 0) & (start + length <= sizes[row])
            starts = np.zeros(len(joined) + 1, np.int32)
            starts[(ends - sizes)[row[inside]] + start[inside] + 1] = 1
            starts = np.cumsum(starts, dtype=np.int32)
            gone = starts[1:] > np.concatenate([np.zeros(length, np.int32), starts[1:]])[: len(joined)]
            removed, kept = [], []
            for end, size in zip(ends.tolist(), sizes.tolist()):
                own = gone[end - size : end]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2) if own.any() else own[:0]
                removed.append([{"start": a, "length": b - a} for a, b in edges.tolist()])
                kept.append(joined[end - size : end][~own].tobytes() if removed[-1] else joined[end - size : end].tobytes())
            part = part.drop_columns(["_found"])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            for name, values, kind in (("n_bytes", sizes, pa.int64()), ("removed", removed, kind), ("kept", kept, pa.binary())):
                part = part.append_column(name, pa.array(values, kind))
            yield part

    return joined.mapInArrow(remove, T.StructType(docs.schema.fields + added.fields))


def removed_bytes(docs: DataFrame) -> DataFrame:
    """How many bytes of each document repeat an earlier one, in how many spans, and a digest of the rest."""
    left = remove_repeated_bytes(docs.select("doc_id", "text"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
