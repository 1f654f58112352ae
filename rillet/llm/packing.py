"""Pack documents into as few training sequences of a fixed number of tokens as possible.

Pieces of documents are packed by length alone, with a linear grouping scheme. The number of pieces of
each length is a table of at most one row per length, whatever the corpus; from it a plan is made on
the driver: large lengths are rounded up within groups of equal size, combinations of the few rounded
lengths are optimised, pieces of the actual lengths take the places, and small ones go where they fit
best. The plan says which ranks of a length go to which sequences, and Spark joins it to the pieces.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.shared import slices, write_once

#: Lengths above this share of a sequence are grouped and combined, the others fill the gaps.
LARGE = 1 / 8
#: Numbers of groups to try; the plan with the fewest sequences counts.
GROUPS = (8, 16, 32, 64)
#: Pieces that are numbered in one task, on average.
NUMBERED = 100_000
#: White space characters, and how many in a row are encoded apart: the splitting pattern tries every end of
#: a run that a word follows, and gives up after a million.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = 100_000
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """The byte-level BPE vocabulary in a tokenizers JSON file, as a tiktoken encoder.

    Such files write each byte as a printable character: Latin-1 ones stand for themselves, the other
    bytes for the characters from U+0100 on. An id is the rank of its merge. The file's added tokens are
    found in texts before all else and have ids of their own.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, added = content["model"]["vocab"], {token["content"]: token["id"] for token in content["added_tokens"]}
    if any(token[rule] for token in content["added_tokens"] for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path}: added tokens that depend on the characters around them are not supported")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    ranks = {bytes(map(byte_of.get, token)): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def text_parts(text: str, added: Collection[str]) -> list[str]:
    """Cut a text before the last character of every long run of white space that text follows.

    The tokenizer splits there too, so the parts' ids are the text's. A run before an added token stays whole.
    """
    if len(text) <= LONG_SPACE:
        return [text]
    ends = "|".join(map(re.escape, [*added])) or r"(?!)"
    runs = re.finditer(rf"(?<!{SPACE}){SPACE}{{{LONG_SPACE},}}+(?!{ends}|\Z)", text)
    cuts = [0, *(run.end() - 1 for run in runs), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, ended by `end_id`, in pieces of at most `capacity` tokens.

    Returns doc_id, piece (from 0), start (tokens of the document before it), length and ids (unsigned
    little-endian 32-bit numbers, as training shards hold them). Only documents longer than `capacity`
    are cut; then the first piece is the shorter one. A null text is an empty one: its end id alone. An
    added token of the tokenizer that is spelled out in a text gets its own id, as the tokenizer gives it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer_path)
        encode = lambda part: encoder.encode_to_numpy(part, allowed_special="all").astype("<u4").tobytes()
        ending = np.array([end_id], "<u4").tobytes()
        for part in slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = b"".join(map(encode, text_parts(text or "", encoder.special_tokens_set))) + ending
                total = len(ids) // 4
                start, end = 0, (total - 1) % capacity + 1
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, end - start, ids[4 * start : 4 * end]))
                    start, end = end, end + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class Plan:
    """Sequences that are open, by the tokens they have left, and the runs of pieces put in them.

    A run puts the pieces of one length with ranks from `first_rank` on, one each, into consecutive
    sequences at the same offset.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.left, self.sequences = capacity, dict(counts), 0
        self.used: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, sequence: int, count: int, offset: int) -> None:
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def start(self, lengths: list[int], count: int) -> None:
        """Open `count` sequences that begin with these lengths."""
        offset = 0
        for length in lengths:
            self.put(length, self.sequences, count, offset)
            offset += length
        self.open[self.capacity - offset].append((self.sequences, count))
        self.sequences += count

    def best_fit(self, length: int) -> None:
        """Put what is left of a length where the least room remains, then into new sequences."""
        while self.left[length]:
            room = min((r for r, runs in self.open.items() if r >= length and runs), default=None)
            if room is None:
                self.start([length], -(-self.left[length] // (self.capacity // length)))
                continue
            sequence, count = self.open[room].pop()
            placed = min(count, self.left[length])
            if placed < count:
                self.open[room].append((sequence + placed, count - placed))
            self.put(length, sequence, placed, self.capacity - room)
            self.open[room - length].append((sequence, placed))


def combinations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """How often to use which combination of sizes: the linear programme of cutting stock, rounded down.

    Combinations are added as long as a knapsack over the current prices finds one that pays.
    """
    basis, lengths = np.diag([capacity // s for s in sizes]).astype(float), np.array(sizes)
    for _ in range(50 * len(sizes)):
        use = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        # Sizes are at most `capacity`, so a value at a negative index is one not reached yet: zero.
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(1, capacity + 1):
            with_each = np.where(lengths <= room, value[room - lengths] + prices, 0)
            k = int(np.argmax(with_each))
            value[room], last[room] = (with_each[k], k) if with_each[k] > value[room - 1] + 1e-12 else (value[room - 1], -1)
        if value[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(len(sizes)), capacity
        while room > 0:
            if (k := last[room]) >= 0:
                column[k] += 1
            room -= sizes[k] if k >= 0 else 1
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    use = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-9).astype(int)
    return [(basis[:, k].astype(int), int(n)) for k, n in enumerate(use) if n]


def plan_sequences(counts: dict[int, int], capacity: int, groups: int) -> Plan:
    """Plan where the pieces go, from the number of pieces of each length and one number of groups."""
    plan = Plan(counts, capacity)
    large = sorted((n for n in counts if n > capacity * LARGE), reverse=True)
    total = sum(counts[n] for n in large)
    # Groups of equal cardinality, longest first; all of a group count as its longest.
    members: list[list[int]] = []
    seen = 0
    for n in large:
        if not members or seen >= total * len(members) / groups:
            members.append([])
        members[-1].append(n)
        seen += counts[n]
    if members:
        sizes, demand = [m[0] for m in members], np.array([float(sum(counts[n] for n in m)) for m in members])
        for column, uses in combinations(sizes, demand, capacity):
            places = [k for k, n in enumerate(column) for _ in range(n)]
            while uses:
                # As many sequences in a row as have pieces of the same actual lengths. They are
                # shorter than planned, so the last place takes the longest piece that now fits.
                need: dict[int, int] = defaultdict(int)
                chosen: list[int] = []
                for k in places:
                    fitting = plan.left if len(chosen) == len(places) - 1 else members[k]
                    room = capacity - sum(chosen)
                    best = max((n for n in fitting if n <= room and plan.left[n] > need.get(n, 0)), default=None)
                    if best is None:
                        break
                    chosen.append(best)
                    need[best] += 1
                if len(chosen) < len(places):
                    break
                many = min([uses, *(plan.left[n] // c for n, c in need.items())])
                plan.start(chosen, many)
                uses -= many
    for n in sorted(counts, reverse=True):
        plan.best_fit(n)
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there; other columns stay.

    `pieces` needs doc_id, piece and length (1 to `capacity`) and is read more than once, so it should
    be a stored table. Pieces of equal length are interchangeable: repeated rows each get a place.
    Without pieces there are no sequences.
    """
    spark = pieces.sparkSession
    # Numbering all pieces of one length in one task would not scale: shares are numbered apart.
    shares = max(64, pieces.count() // NUMBERED)
    pieces = pieces.drop("sequence_id", "offset").withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = pieces.groupBy("length", "_share").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    runs = min((plan_sequences(totals, capacity, g) for g in GROUPS), key=lambda plan: plan.sequences).runs
    plan = spark.createDataFrame(runs, "length long, _from long, _count long, _sequence long, offset long")
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")) - 1)
    placed = ranked.join(firsts, ["length", "_share"]).withColumn("_rank", F.col("_rank") + F.col("_first"))
    at = F.col("_rank") - F.col("_from")
    # The plan has some thousand rows at most: its size depends on the capacity, not on the corpus.
    return (
        placed.join(F.broadcast(plan), "length")
        .where((at >= 0) & (at < F.col("_count")))
        .withColumn("sequence_id", F.col("_sequence") + at)
        .select(*[c for c in pieces.columns if c != "_share"], "sequence_id", "offset")
    )


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its ids instead of the ids."""
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(write_once(pieces, "pieces"), capacity)
